"""Phrases whose words stand together more often than their parts alone would suggest.

Every shard of texts is turned into a weighted acyclic automaton: its arcs carry words, and each
state holds how often the phrase that leads to it occurs. The automata are cut by the first two
words of their phrases; Spark brings the pieces of one range together, where their union is built arc by
arc and the weights are summed. A phrase cannot be more frequent than its beginning, so a state below the
least count ends there with all that follows it. The parts of the phrases that remain are then looked up
in the same counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercalake.llm.rows import map_batches, ship_package
from mercalake.llm.word_ids import number_words, text_blocks
from mercalake.sources.tables import read_source

BREAKS = "[.,;:!?\n-\r]+"
MAX_WORDS = 4
SHARD_BYTES = 12 << 20

MIN_COUNT = 30
# A phrase goes if a longer one accounts for this percentage of its occurrences.
MAX_INSIDE_PERCENT = 80
PER_LANGUAGE = 2000

# One level of an automaton: for each arc the state it leaves (a state bears the number of the arc that
# leads to it), its word and its weight. The first level holds pairs of words, where the state stands for
# the first word; a single word is followed by the number after the last one.
Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def count_transducer(words: np.ndarray, n_words: int, stop: int) -> list[Level]:
    """The automaton of all runs of up to ``MAX_WORDS`` words that do not cross the word ``stop``.

    All positions of the text advance together, one arc for each level; positions in the same state
    with the same next word share an arc.
    """
    at = np.flatnonzero(words != stop)
    follow = np.append(words, stop)
    pairs = at[follow[at + 1] != stop]
    single = np.bincount(words[at], minlength=n_words)
    present = np.flatnonzero(single)
    code, state, count = np.unique(words[pairs] * (n_words + 1) + follow[pairs + 1], return_inverse=True, return_counts=True)
    levels = [(np.concatenate([code // (n_words + 1), present]),
               np.concatenate([code % (n_words + 1), np.full(len(present), n_words)]), np.concatenate([count, single[present]]))]
    at = pairs
    for width in range(2, MAX_WORDS):
        going = follow[np.minimum(at + width, len(words))] != stop
        at, state = at[going], state[going]
        code, state, count = np.unique(state * n_words + follow[at + width], return_inverse=True, return_counts=True)
        levels.append((code // n_words, code % n_words, count))
    return levels


def cut_by_prefix(levels: list[Level], words: pa.Array, n_ranges: int) -> Iterator[tuple[int, pa.Array, list[Level]]]:
    """The automaton in up to ``n_ranges`` smaller ones, by a hash of the first two words, each with its own words."""
    hashes = np.fromiter((xxhash.xxh32_intdigest(w) for w in words.to_pylist()), "u8", len(words))
    first, second, _ = levels[0]
    range_of = (hashes[first] * np.uint64(31) + np.append(hashes, np.uint64(7))[second]) % np.uint64(n_ranges)
    range_of = range_of.astype(np.min_scalar_type(n_ranges))
    sorted_levels, edges, place = [], [], None
    for depth, (parent, label, weight) in enumerate(levels):
        if depth:
            # A longer phrase lies in the range of its beginning.
            range_of, parent = range_of[parent], place[parent]
        order = np.argsort(range_of, kind="stable")
        sorted_levels.append((parent[order], label[order], weight[order]))
        edges.append(np.searchsorted(range_of[order], np.arange(n_ranges + 1)))
        place = np.empty(len(order), "i8")
        place[order] = np.arange(len(order))
    for r in np.flatnonzero(np.diff(edges[0])):
        parts = [tuple(column[e[r]:e[r + 1]] for column in level) for level, e in zip(sorted_levels, edges)]
        used = np.zeros(len(words) + 1, bool)
        for numbers in (parts[0][0], *(label for _, label, _ in parts)):
            used[numbers] = True
        used[-1] = False
        number = np.cumsum(used) - used
        renumbered = [(parent - edges[depth - 1][r] if depth else number[parent], number[label], weight)
                      for depth, (parent, label, weight) in enumerate(parts)]
        yield int(r), words.take(pa.array(np.flatnonzero(used))), renumbered


def to_bytes(words: pa.Array, levels: list[Level]) -> bytes:
    """An automaton as compressed Arrow data. Parents ascend almost everywhere, so their steps are kept."""
    columns = {"words": words}
    for depth, (parent, label, weight) in enumerate(levels):
        columns |= {f"parent{depth}": pa.array(np.diff(parent, prepend=0)), f"label{depth}": pa.array(label), f"weight{depth}": pa.array(weight)}
    row = pa.record_batch([pa.ListArray.from_arrays([0, len(c)], c) for c in columns.values()], names=list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(row)
    return sink.getvalue().to_pybytes()


def from_bytes(data: bytes) -> tuple[pa.Array, list[Level]]:
    row = pa.ipc.open_stream(data).read_next_batch()
    column = lambda name: row.column(name).flatten()
    return column("words"), [(np.cumsum(column(f"parent{d}").to_numpy()), column(f"label{d}").to_numpy(), column(f"weight{d}").to_numpy())
                             for d in range(MAX_WORDS - 1)]


def union(automata: list[tuple[pa.Array, list[Level]]], min_count: int) -> Iterator[tuple[pa.Array, int, np.ndarray]]:
    """Sum the weights of automata of one range: phrases of at least ``min_count``, their length and weights.

    The first item is the sum over all single words, with an empty phrase of length 0.
    """
    coded = pa.chunked_array([words for words, _ in automata]).combine_chunks().dictionary_encode()
    words, numbers = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype("i8")
    n, start, renumber = len(words), 0, []
    for own, _ in automata:
        # The number after an automaton's last word says that there is no second word.
        renumber.append(np.append(numbers[start:start + len(own)], n))
        start += len(own)
    states, phrases = renumber, words
    for depth in range(MAX_WORDS - 1):
        arcs = []
        for state, number, (_, levels) in zip(states, renumber, automata):
            parent, label, weight = levels[depth]
            arcs.append((state[parent], number[label], weight))
        parent, label, weight = (np.concatenate(c) for c in zip(*arcs))
        reached = np.flatnonzero(parent >= 0)
        code, arc = np.unique(parent[reached] * (n + 1) + label[reached], return_inverse=True)
        total = np.zeros(len(code), "i8")
        np.add.at(total, arc, weight[reached])
        parent_of, label_of = code // (n + 1), code % (n + 1)
        if not depth:
            yield pa.array([""]), 0, total[label_of == n].sum(keepdims=True)
        kept = np.flatnonzero(total >= min_count)
        after = np.full(len(code), -1)
        after[kept] = np.arange(len(kept))
        target = np.full(len(parent), -1)
        target[reached] = after[arc]
        states = np.split(target, np.cumsum([len(p) for p, _, _ in arcs])[:-1])
        single = label_of[kept] == n
        ends = pc.if_else(pa.array(single), "", pc.binary_join_element_wise("", words.take(pa.array(np.where(single, 0, label_of[kept]))), " ")) \
            if len(words) else pa.array([], pa.string())
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(parent_of[kept])), ends, "")
        for length, chosen in ((1, single), (depth + 2, ~single)):
            yield phrases.filter(pa.array(chosen)), length, total[kept][chosen]


def phrase_counts(documents: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
                  n_ranges: int | None = None) -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and ``n`` of all phrases of 1 to ``MAX_WORDS`` words that occur
    ``min_count`` times or more in a language; a row of length 0 has the number of all its words.

    ``n_ranges`` is the number of prefix ranges, by default two for each shuffle partition of the session.
    """
    spark = documents.sparkSession
    n_ranges = n_ranges or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    types = pa.schema([("lang", pa.string()), ("prefix_range", pa.int32()), ("automaton", pa.binary())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, SHARD_BYTES):
            for name in pc.unique(block["lang"]).to_pylist():
                texts = block.filter(pc.equal(block["lang"], name))["text"].combine_chunks()
                # A stop after each text keeps phrases from running on into the next one.
                texts = pc.binary_join_element_wise(pc.replace_substring_regex(texts, BREAKS, " . "), " .", "")
                numbers, _, words = number_words(texts)
                levels = count_transducer(numbers, len(words), pc.index(words, ".").as_py())
                rows = [(name, r, to_bytes(*part)) for r, *part in cut_by_prefix(levels, words, n_ranges)]
                if rows:
                    yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*rows), types)], schema=types)

    found = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n_words", pa.int32()), ("n", pa.int64())])

    def merge(group: pa.Table) -> pa.Table:
        parts = [from_bytes(a) for a in group["automaton"].to_pylist()]
        name = group["lang"][0].as_py()
        return pa.concat_tables([pa.table([pa.array([name] * len(p), pa.string()), p.cast(pa.string()), pa.array([n] * len(p), pa.int32()), pa.array(w)],
                                          schema=found) for p, n, w in union(parts, min_count)])

    ship_package(spark)
    rows = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    automata = map_batches(rows, build, "lang string, prefix_range int, automaton binary")
    merged = automata.groupBy("lang", "prefix_range").applyInArrow(merge, "lang string, phrase string, n_words int, n long")
    # Each phrase has one row already; the numbers of words come from all ranges.
    return merged.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
                 max_inside_percent: int = MAX_INSIDE_PERCENT, per_language: int = PER_LANGUAGE,
                 n_ranges: int | None = None) -> DataFrame:
    """The best phrases of 2 to ``MAX_WORDS`` words in each language, by how firmly their parts hold together.

    A phrase found ``a`` times is cut after each of its words; where its parts occur ``l`` and ``r`` times, the cut
    scores two million times a / (l + r), rounded down, and the lowest cut counts (of equal ones the first). Phrases go
    if a longer one of at least ``min_count`` accounts for ``max_inside_percent`` of their occurrences. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.

    Texts without a language count as ``und``. NULL and empty texts have no words, repeated rows count each time, and an
    empty table gives an empty result. Equal phrases are ranked by count, then by their bytes.
    """
    counts = phrase_counts(documents, text, lang, min_count, n_ranges).checkpoint()
    phrases = counts.where("n_words > 1").withColumnRenamed("n", "a")
    part = lambda start, length: F.array_join(F.slice(F.split("phrase", " "), start, length), " ")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
            .withColumns({"first": part(F.lit(1), F.col("k")), "rest": part(F.col("k") + 1, F.col("n_words") - F.col("k"))}))
    weights = counts.where("n_words > 0")
    cuts = (cuts.join(weights.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(weights.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    # Counts are widened first: two million times a count may pass 64 bits.
    score = F.expr("cast(2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r) as long)")
    scored = (cuts.groupBy("lang", "phrase", "n_words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "n_words", "a", "cut.score", "cut.l", "cut.r"))

    inner = F.expr("flatten(transform(sequence(2, n_words - 1), m -> transform(sequence(1, n_words - m + 1), "
                   "i -> array_join(slice(split(phrase, ' '), i, m), ' '))))")
    longer = (phrases.where("n_words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around"))
              .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    own = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * max_inside_percent))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A first ranking within slices of a language leaves few rows for the one over all of it.
    slices = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    ranked = (own.withColumn("rank", F.row_number().over(slices)).where(F.col("rank") <= per_language)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= per_language))
    totals = counts.where("n_words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language over all documents."""
    return collocations(read_source(spark, tables_dir, "documents"))
