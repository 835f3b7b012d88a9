"""Token counts by greedy longest match, in one pass over each word.

The vocabulary is a trie. When no vocabulary string goes on with the next letter, the
longest one read so far is taken off and matching resumes in the middle of what follows:
the failure link of a trie node leads to where that is, and its pop count says how many
tokens were taken off on the way. Counting adds up pop counts; no token is ever built.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from restock.llm.tokenizer_file import WordTokenizer
from restock.llm.words import WordCache
from restock.session import ship_package

ROOT, NOWHERE = 0, -1


class LongestMatch:
    """Counts the tokens of a greedy longest-match split of a sequence of letters."""

    def __init__(self, vocabulary: list[list[str]]):
        """``vocabulary`` gives each token as its letters."""
        self.children: list[dict[str, int]] = [{}]
        token = [False]
        for letters in vocabulary:
            node = ROOT
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    token.append(False)
                node = self.children[node][letter]
            token[node] = node != ROOT
        self.links, self.pops = [NOWHERE] * len(token), [0] * len(token)
        waiting = deque([ROOT])
        while waiting:
            node = waiting.popleft()
            for letter, child in self.children[node].items():
                if token[child]:
                    self.links[child], self.pops[child] = ROOT, 1
                else:
                    link, pops = self.links[node], self.pops[node]
                    while link != NOWHERE and letter not in self.children[link]:
                        link, pops = self.links[link], pops + self.pops[link]
                    if link != NOWHERE:
                        self.links[child], self.pops[child] = self.children[link][letter], pops
                waiting.append(child)

    def count(self, letters: list[str]) -> int | None:
        """How many tokens the letters split into; None if the vocabulary can't spell them."""
        node, found = ROOT, 0
        for letter in letters:
            while letter not in self.children[node]:
                if self.links[node] == NOWHERE:
                    return None
                found += self.pops[node]
                node = self.links[node]
            node = self.children[node][letter]
        while node != ROOT:
            if self.links[node] == NOWHERE:
                return None
            found += self.pops[node]
            node = self.links[node]
        return found


def vocabulary_letters(tokenizer: WordTokenizer) -> list[list[str]]:
    """The tokenizer's strings as letters, the last of each joined with the word-end mark if it has one."""
    split = []
    for token in tokenizer.vocabulary:
        ends = token.endswith(tokenizer.word_end) and token != tokenizer.word_end
        letters = list(token.removesuffix(tokenizer.word_end) if ends else token)
        split.append(letters[:-1] + [letters[-1] + tokenizer.word_end] if ends else letters)
    return split


def token_count(text: Column, tokenizer: WordTokenizer) -> Column:
    """The number of tokens (bigint) of whole texts; zero for null and empty ones.

    A word that the vocabulary can't spell counts as one unknown token, and so does a special token.
    """
    ship_package(SparkSession.active())
    automaton = LongestMatch(vocabulary_letters(tokenizer))

    def length(chunk: str) -> int:
        if chunk[0] == " ":  # a special token
            return 1
        return sum(1 if (n := automaton.count(word)) is None else n for word in tokenizer.words(chunk))

    known = WordCache(length)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([sum(map(known.__getitem__, tokenizer.chunks(text.as_py()))) for text in texts], pa.int64())

    return count(text)
