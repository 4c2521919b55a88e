"""Language-model scores from all ways to split words into the pieces of a vocabulary.

An existing subword vocabulary gives the pieces and, by their order, the weights to start from. One round of
expected counts over the training words fits the weights to the corpus. The probability of a word is then
the sum over all its segmentations, found by a forward recursion over its bytes. No piece spans two words,
so a document's probability is the product over its words, and each distinct word is worked out once,
however often it occurs. Known words lean on their own counts, unknown ones on their pieces alone
(Witten-Bell smoothing).

Documents are held in blocks with numbered words. Spark sums the counts of each word over all blocks,
scores the distinct words, and hands every block the values of the words in it.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from math import exp, log, log10

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from mercalake.llm.rows import map_batches, map_rows
from mercalake.llm.word_ids import number_words, text_blocks
from mercalake.session import run_folder
from mercalake.sources.tables import read_source

BLOCK_BYTES = 8 << 20
# Weight of the vocabulary's own order, in pieces, against what the corpus shows.
PRIOR_PIECES = 10_000


def starting_weights(vocabulary: str | None = None) -> dict[bytes, float]:
    """Log probabilities of the pieces of a sentencepiece vocabulary, the best-scored ones the most likely.

    A space marks the start of a word. Pieces that lower-case words cannot hold are left out; single bytes
    are always there, so that every word has a segmentation.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ordinary = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in sorted(ordinary, key=model.get_score, reverse=True)]
    pieces = [p for p in pieces if p == p.lower() and b" " not in p[1:]]
    pieces = list(dict.fromkeys([*pieces, *(bytes([b]) for b in range(256))]))
    total = sum(1 / (rank + 2) for rank in range(len(pieces)))
    return {piece: -log((rank + 2) * total) for rank, piece in enumerate(pieces)}


def arcs(word: bytes, weights: dict[bytes, float], longest: int) -> list[list[tuple[int, float]]]:
    """For each end in ``word``, where the pieces that end there start, with their weights."""
    return [[(start, weight) for start in range(max(0, end - longest), end) if (weight := weights.get(word[start:end])) is not None]
            for end in range(1, len(word) + 1)]


def log_sum(terms: list[float]) -> float:
    top = max(terms)
    return top + log(sum([exp(t - top) for t in terms])) if len(terms) > 1 else top


def forward(lattice: list[list[tuple[int, float]]]) -> list[float]:
    """Log probability of each beginning of a word, over all its segmentations."""
    reached = [0.0]
    for entering in lattice:
        reached.append(log_sum([reached[start] + weight for start, weight in entering]))
    return reached


def expected_pieces(word: bytes, weights: dict[bytes, float], longest: int) -> Iterator[tuple[bytes, float]]:
    """Each piece of each segmentation of ``word``, with its share in the word's probability."""
    lattice = arcs(word, weights, longest)
    reached = forward(lattice)
    leaving = defaultdict(list)
    after = [0.0] * (len(word) + 1)
    for end in range(len(word), 0, -1):
        if end < len(word):
            after[end] = log_sum(leaving.pop(end)) if end in leaving else float("-inf")
        for start, weight in lattice[end - 1]:
            share = weight + after[end]
            leaving[start].append(share)
            yield word[start:end], exp(reached[start] + share - reached[-1])


def fitted_weights(words: DataFrame, weights: dict[bytes, float]) -> dict[bytes, float]:
    """The weights after one round of expected counts over ``words`` (``word``, ``c``).

    Sums per piece are all that reaches the driver: one number for each piece of the vocabulary.
    """
    longest = max(map(len, weights))
    schema = StructType([StructField("piece", BinaryType()), StructField("n", DoubleType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for word, c in zip(*(column.to_pylist() for column in batch.columns)):
                for piece, share in expected_pieces(b" " + word.encode(), weights, longest):
                    sums[piece] += c * share
        yield pa.record_batch([pa.array(list(sums), pa.binary()), pa.array(list(sums.values()), pa.float64())], names=["piece", "n"])

    found = {bytes(r.piece): r.n for r in map_batches(words.select("word", "c"), count, schema).groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    total = sum(found.values()) + PRIOR_PIECES
    return {piece: log((found.get(piece, 0.0) + PRIOR_PIECES * exp(weight)) / total) for piece, weight in weights.items()}


def pack_numbers(numbers: np.ndarray, n_words: np.ndarray) -> bytes:
    """The word numbers of texts of ``n_words`` words each, compressed. Scores do not depend on the order of
    words, so each text's numbers ascend, and mostly small steps are stored, a plane for each of their bytes."""
    top = int(numbers.max(initial=0)) + 1
    ascending = np.sort(np.repeat(np.arange(len(n_words)), n_words) * top + numbers) % top
    steps = np.diff(ascending, prepend=0).astype("<i4")
    return zstandard.compress(steps.view("u1").reshape(-1, 4).T.tobytes())


def unpack_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), "u1").reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<i4").ravel())


def write_blocks(documents: DataFrame, folder: str) -> DataFrame:
    """Store ``key``, ``held_out`` and ``text`` rows as blocks of numbered words; each block lists its distinct
    words and how often its training documents hold them."""
    key = documents.schema["key"].dataType
    schema = StructType([StructField("keys", ArrayType(key)), StructField("held_out", ArrayType(BooleanType())),
                         StructField("n_words", ArrayType(LongType())), StructField("numbers", BinaryType()),
                         StructField("words", ArrayType(StringType())), StructField("counts", ArrayType(LongType()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_blocks(batches, BLOCK_BYTES):
            numbers, n_words, words = number_words(rows["text"])
            held_out = rows["held_out"].to_numpy()
            counts = np.bincount(numbers[~np.repeat(held_out, n_words)], minlength=len(words))
            columns = [rows["key"].combine_chunks(), pa.array(held_out), pa.array(n_words), pack_numbers(numbers, n_words), words, pa.array(counts)]
            yield pa.record_batch([pa.array([c], pa.binary()) if isinstance(c, bytes) else pa.ListArray.from_arrays([0, len(c)], c) for c in columns],
                                  names=schema.names)

    map_batches(documents, build, schema).withColumn("block", F.monotonically_increasing_id()).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def score_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", held_out: Column | None = None,
                    vocabulary: str | None = None) -> DataFrame:
    """Score every text with a model learnt from the rows where ``held_out`` is not true.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens that the training texts
    hold), ``train_tokens``, ``base_score`` (log10 probability by add-one counts of whole tokens) and ``score``
    (log10 probability by the lattice model). Words are split at white space, A-Z in lower case.

    NULL and empty texts have an end alone. Rows that share a key are scored one by one. Without training texts all
    words rest on their pieces. ``vocabulary`` is the path of a sentencepiece model, by default ``piece_bpe_32k.model``
    in the folder named by ``TOKENIZER_DIR``.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.lit(False) if held_out is None else held_out, F.lit(False)).alias("held_out"), F.col(text).cast("string").alias("text"))
    blocks = write_blocks(rows, run_folder(documents.sparkSession, "word_blocks"))
    in_blocks = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select("block", "at", F.col("w.words").alias("word"), F.col("w.counts").alias("c"))
    words = in_blocks.groupBy("word").agg(F.sum("c").alias("c")).checkpoint()

    trained = blocks.select(F.size(F.filter("held_out", lambda h: ~h)).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("ends"))
    known = words.where("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v"))
    (ends,), (n, v) = trained.first(), known.first()
    weights = fitted_weights(words.where("c > 0"), starting_weights(vocabulary))
    longest = max(map(len, weights))
    end_share = (ends + 1) / (n + ends + 2)

    def word_score(word: str, c: int) -> tuple[str, int, float]:
        pieces = forward(arcs(b" " + word.encode(), weights, longest))[-1]
        # Far below what a float can hold, a very long word rests on the logarithm alone.
        own = log(c + v * exp(pieces)) if c else (log(v) if v else 0.0) + pieces
        return word, c, (own - (log(n + v) if v else 0.0) + log(1 - end_share)) / log(10)

    scored = map_rows(words, lambda: word_score, StructType([StructField("word", StringType()), StructField("c", LongType()), StructField("score", DoubleType())]))
    # A block lists each of its words once, so what is gathered here is no longer than the block.
    values = in_blocks.drop("c").join(scored, "word").groupBy("block").agg(F.collect_list(F.struct("at", "c", "score")).alias("values"))

    train_tokens, base_total, end_known = n + ends, log10(n + ends + v + (ends > 0) + 1), int(ends > 0)
    base_end, score_end = log10(ends + 1) - base_total, log10(end_share)
    schema = StructType([StructField("key", documents.schema[key].dataType), StructField("held_out", BooleanType()),
                         *(StructField(c, LongType()) for c in ("n_tokens", "n_known", "train_tokens")),
                         *(StructField(c, DoubleType()) for c in ("base_score", "score"))])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                value = lambda name: batch.column(name)[i].values
                n_words = value("n_words").to_numpy()
                numbers = unpack_numbers(batch.column("numbers")[i].as_py())
                found = value("values")
                order = np.argsort(found.field("at").to_numpy()) if found is not None else np.empty(0, "i8")
                c, score = ((found.field(f).to_numpy()[order] if found is not None else np.empty(0)) for f in ("c", "score"))
                text = np.repeat(np.arange(len(n_words)), n_words)
                total = lambda of_word: np.bincount(text, of_word[numbers], len(n_words))
                yield pa.record_batch([
                    value("keys"), value("held_out"), pa.array(n_words + 1), pa.array(total(c > 0).astype("i8") + end_known),
                    pa.array(np.full(len(n_words), train_tokens)), pa.array(total(np.log10(c + 1) - base_total) + base_end), pa.array(total(score) + score_end)],
                    names=schema.names)

    joined = blocks.select("block", "keys", "held_out", "n_words", "numbers").join(values, "block", "left").drop("block")
    return map_batches(joined, finish, schema).withColumnRenamed("key", key)


def word_lattice_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, learning from about six in seven of them, drawn by a checksum of their id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_source(spark, tables_dir, "documents"), held_out=held_out)
