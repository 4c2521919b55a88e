"""Texts as numbered words, a whole block of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of about ``size`` bytes; a longer row has a table of its own."""
    held, total = [], 0
    for batch in batches:
        step = max(1, int(batch.num_rows * size / 8 / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            if held and total + part.nbytes > size:
                yield pa.Table.from_batches(held).combine_chunks()
                held, total = [], 0
            held.append(part)
            total += part.nbytes
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def number_words(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of all texts by number, the number of words in each text, and the distinct words.

    A-Z count as lower case; words are what white space of ASCII leaves. NULL has no words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lists = pc.ascii_split_whitespace(pc.fill_null(pc.ascii_lower(texts), ""))
    edges, coded = lists.offsets.to_numpy(), lists.flatten().dictionary_encode()
    numbers, words, n_words = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary, np.diff(edges).astype("i8")
    # White space at either end of a text leaves an empty word there.
    empty = pc.index(words, "").as_py()
    if empty >= 0:
        at = np.flatnonzero(numbers == empty)
        n_words -= np.bincount(np.searchsorted(edges, at + edges[0], "right") - 1, minlength=len(texts))
        numbers = np.delete(numbers, at)
        numbers = numbers - (numbers > empty)
        words = pa.concat_arrays([words[:empty], words[empty + 1:]])
    return numbers.astype("i8"), n_words, words
