"""Per-word results kept inside a task, so that a common word is worked out once."""

from __future__ import annotations

from collections.abc import Callable

import regex

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def letter_words(text: str | None) -> list[str]:
    """The lower-cased runs of letters of a text; none for a null text."""
    return _WORD.findall(text.lower()) if text else []


class WordCache(dict):
    """A dict that computes missing values and holds ``limit`` of them at most.

    Once half full it starts afresh and keeps the values so far aside. Those asked for
    again move back, so common words stay while rare ones go.
    """

    def __init__(self, compute: Callable | None, limit: int = 250_000):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.older: dict = {}

    def __missing__(self, word):
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        self[word] = value
        return value

    def learn(self, words: set, compute_all: Callable) -> None:
        """Have the values of all ``words`` at hand, the missing ones worked out in one call."""
        missing = [word for word in words if word not in self]
        if len(self) + len(missing) > self.limit:
            self.clear()
            missing = list(words)
        self.update(zip(missing, compute_all(missing)))


_kept: dict[str, WordCache] = {}


def kept_cache(model_key: str, compute: Callable | None, limit: int = 250_000) -> WordCache:
    """The cache of a model in this worker process, kept from task to task; one model's at a time."""
    if model_key not in _kept:
        _kept.clear()
        _kept[model_key] = WordCache(compute, limit)
    return _kept[model_key]
