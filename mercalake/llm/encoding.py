"""Token ids of whole texts, with each distinct word encoded once per task.

The vocabularies read here split texts into words before they merge symbols, and no token
crosses a word. A text's ids are therefore the ids of its words, one after the other, and the
tokenizers library needs to see each distinct word only once.
"""

from __future__ import annotations

import json
import os
import re
from array import array

WORD_VOCABULARY = "word_bpe_49k.json"

# Texts within Latin-1 need no Unicode normalisation beyond lower case. These are the words of
# the vocabulary's own split pattern for lower-case Latin-1 text: letters, single digits,
# English contractions, and runs of anything else but white space.
_LETTERS = "a-zªµºß-öø-ÿ"
_DIGITS = "0-9²³¹¼-¾"
LATIN_WORD = re.compile(
    f"[{_LETTERS}]+|[{_DIGITS}]|'(?:s|t|re|ve|m|ll|d)|[^\\t-\\r \\x85\\xa0{_LETTERS}{_DIGITS}]+")


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizers ``.json`` file; by default the word vocabulary in TOKENIZER_DIR.

    It is read once where the job is planned and shipped with the tasks (under 2 MB), so
    executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), encoding="utf-8") as f:
        return f.read()


def added_tokens(definition: str) -> list[str]:
    """The special strings that a tokenizer takes out of a text before anything else."""
    return [t["content"] for t in json.loads(definition)["added_tokens"]]


def byte_symbols() -> dict[int, str]:
    """For ``str.translate``: the printable character that stands for each byte in byte-level
    vocabularies. It is the byte's own where that is printable in Latin-1, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return {b: chr(b if b in printable else next(spare)) for b in range(256)}


SYMBOLS = byte_symbols()


def as_symbols(word: str) -> str:
    """A word as the symbols of its UTF-8 bytes."""
    return word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(SYMBOLS)


def is_latin(text: str) -> bool:
    """Whether every character lies within Latin-1."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class TextEncoder:
    """Ids of whole texts, equal to what the tokenizers library gives for them.

    ``max_words`` bounds the memory for known words; when it is reached they are forgotten.
    """

    def __init__(self, definition: str, max_words: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = added_tokens(definition)
        self.merge = self.tokenizer.model.tokenize
        self.max_words = max_words
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for NULL."""
        if not text:
            return b""
        if not is_latin(text) or any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        words, known = LATIN_WORD.findall(text.lower()), self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) + len(words) > self.max_words:
            known.clear()
        for word in set(words).difference(known):
            known[word] = array("I", [t.id for t in self.merge(as_symbols(word))]).tobytes()
        return b"".join(map(known.__getitem__, words))


_encoders: dict[str, TextEncoder] = {}


def shared_encoder(definition: str) -> TextEncoder:
    """The encoder of this Python process; tasks that run in it one after the other share its words."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = TextEncoder(definition)
    return _encoders[definition]
