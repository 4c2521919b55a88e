"""Fixtures of the corpus operator tests, imported by each module that uses them."""

import os

import duckdb
import pytest

from mercalake.llm.encoding import tokenizer_definition


@pytest.fixture(scope="session")
def texts():
    """Texts of the small and the odd documents table, NULLs included."""
    found = []
    for folder in ("sf0.001", "odd"):
        path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet")
        found += [t for t, in duckdb.sql(f"select text from '{path}' order by doc_id limit 300").fetchall()]
    return found


@pytest.fixture(scope="session")
def library():
    """The tokenizers library's own view of the vocabulary."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_definition())


# Invented rows with what real tables get wrong: no text, no key, repeated rows, one key for two
# texts, a very long word, and columns named like those the operators add.
ODD_ROWS = [
    (1, "plain words that say very little about anything at all", "a", 1), (1, "another text under the same key", "a", 2),
    (2, None, "a", 3), (3, "", None, 4), (None, "a text without a key", "b", 5), (None, None, None, 6),
    (4, " \n\t ", "b", 7), (5, "x" * 50_000, "b", 8), (6, "same row", "c", 9), (6, "same row", "c", 9),
]
ODD_SCHEMA = "doc_id long, text string, source string, key long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(ODD_ROWS, ODD_SCHEMA).selectExpr(
        "*", "key as spans", "key as _removed", "key as _one", "key as text_hash", "key as n_tokens", "key as term")
