"""Token counts by byte-pair merging, without producing token ids.

A word starts as one symbol per UTF-8 byte. Its adjacent pairs lie in a heap by merge rank and
place, its symbols in a linked list; the pair of lowest rank is merged again and again until no
known pair is left. The word then has as many tokens as it had symbols, less the merges.
Spark deals the texts out; each task counts a distinct word once.
"""

from __future__ import annotations

import heapq
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mercalake.llm.encoding import LATIN_WORD, added_tokens, as_symbols, is_latin, tokenizer_definition
from mercalake.llm.rows import map_rows
from mercalake.sources.tables import read_source


class MergeCounter:
    """Counts tokens of texts with the merges of a tokenizers BPE file."""

    def __init__(self, definition: str, max_words: int = 1_000_000):
        from tokenizers import Tokenizer

        model = json.loads(definition)["model"]
        vocabulary, self.word_end = model["vocab"], model["end_of_word_suffix"] or ""
        self.symbol_id = vocabulary
        # (left id, right id) -> (rank, id of the merged symbol)
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        # Only used to normalise and split texts beyond Latin-1.
        self.tokenizer = Tokenizer.from_str(definition)
        special = sorted(added_tokens(definition), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.max_words = max_words
        self.known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a special string inside it counts as one token. NULL has none."""
        if not text:
            return 0
        if self.special is None:
            return self._count_plain(text)
        total, at = 0, 0
        for found in self.special.finditer(text):
            total += self._count_plain(text[at:found.start()]) + 1
            at = found.end()
        return total + self._count_plain(text[at:])

    def _count_plain(self, text: str) -> int:
        if not is_latin(text):
            normal = self.tokenizer.normalizer.normalize_str(text)
            return sum(self.merged_length(w) for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))
        words, known = LATIN_WORD.findall(text.lower()), self.known
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) + len(words) > self.max_words:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.merged_length(as_symbols(word))
        return sum(map(known.__getitem__, words))

    def merged_length(self, symbols: str) -> int:
        """Tokens left of a word's symbols when every merge that applies is made, lowest rank first."""
        n = len(symbols)
        ids = [self.symbol_id[s] for s in symbols[:-1]] + [self.symbol_id[symbols[-1] + self.word_end]]
        after = list(range(1, n)) + [-1]
        before = list(range(-1, n - 1))
        merges, heap = self.merges, []
        for i in range(n - 1):
            if found := merges.get((ids[i], ids[i + 1])):
                heap.append((found[0], i, ids[i], ids[i + 1], found[1]))
        heapq.heapify(heap)
        merged = 0
        while heap:
            _, i, left, right, new = heapq.heappop(heap)
            j = after[i]
            # A symbol that was merged since the pair was pushed makes the entry void.
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            merged += 1
            ids[i], ids[j] = new, -1
            k = after[i] = after[j]
            if k >= 0:
                before[k] = i
                if found := merges.get((new, ids[k])):
                    heapq.heappush(heap, (found[0], i, new, ids[k], found[1]))
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], new))):
                heapq.heappush(heap, (found[0], h, ids[h], new, found[1]))
        return n - merged


_counters: dict[str, MergeCounter] = {}


def _shared_counter(definition: str) -> MergeCounter:
    if definition not in _counters:
        _counters.clear()
        _counters[definition] = MergeCounter(definition)
    return _counters[definition]


def count_tokens(documents: DataFrame, text: str = "text", tokenizer: str | None = None,
                 name: str = "n_tokens") -> DataFrame:
    """``documents`` with the token count of each text in column ``name`` (long), in place of its text.

    ``tokenizer`` is the path of a byte-level BPE file for the tokenizers library. A NULL or
    empty text has no tokens. Each row is counted by itself: repeated rows, NULL keys and an
    empty table need no special care. A column called ``name`` is replaced.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))
    kept = [c for c in documents.columns if c not in (text, name)]
    schema = StructType([documents.schema[c] for c in kept] + [StructField(name, LongType())])

    def counter():
        tokens = _shared_counter(shipped.value)
        return lambda value, *others: (*others, tokens.count(value))

    return map_rows(documents.select(text, *kept), counter, schema)


def token_counts_query(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    documents = read_source(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(documents).withColumn("over_limit", F.col("n_tokens") > limit)
