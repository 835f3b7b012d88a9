"""A word tokenizer's JSON file: its vocabulary, merges and how it cuts texts into words.

Covers files whose normalizer composes characters (NFC), collapses white space and lowers
case, whose words are contractions, runs of letters, single digits or runs of other
signs, and whose vocabulary spells bytes as printable characters and marks word ends.
"""

from __future__ import annotations

import json
import os
import unicodedata
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path
from uuid import uuid4

import regex

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
SPACE = regex.compile(r"\s+")
# Python's str.split also cuts at these four, which aren't white space in Unicode.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte: itself where it is one, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


@dataclass
class WordTokenizer:
    """The parts of a tokenizer file that encoding needs."""

    vocabulary: dict[str, int]
    merges: list[tuple[str, str]]
    special: dict[str, int]
    word_end: str
    key: str = field(default_factory=lambda: uuid4().hex)

    @classmethod
    def read(cls, folder: str | None = None, name: str = "word_bpe_49k.json") -> WordTokenizer:
        """Read a file from ``folder``, by default the one that the environment names in TOKENIZER_DIR."""
        content = json.loads(Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8"))
        model = content["model"]
        merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        return cls(model["vocab"], merges, special, model["end_of_word_suffix"])

    @cached_property
    def _special_pattern(self) -> regex.Pattern:
        return regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    @cached_property
    def _letters(self) -> dict[int, str]:
        return byte_letters()

    def chunks(self, text: str | None) -> list[str]:
        """A text's pieces between white space, normalized.

        Special tokens are pieces of their own, led by a space: other pieces may come to look like them in lower case.
        """
        if not text:
            return []
        if self.special and any(token in text for token in self.special):
            parts = self._special_pattern.split(text)
            return [chunk for i, part in enumerate(parts) for chunk in ([" " + part] if i % 2 else self._plain_chunks(part))]
        return self._plain_chunks(text)

    def _plain_chunks(self, text: str) -> list[str]:
        # A capital sigma becomes the same small letter everywhere, also at a word's end.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if any(sign in text for sign in SEPARATORS):
            return [chunk for chunk in SPACE.split(text) if chunk]
        return text.split()

    def words(self, chunk: str) -> list[list[str]]:
        """The words of a chunk as lists of byte letters, the last of each with the word-end mark."""
        found = []
        for word in WORDS.findall(chunk):
            letters = [self._letters[byte] for byte in word.encode()]
            letters[-1] += self.word_end
            found.append(letters)
        return found
