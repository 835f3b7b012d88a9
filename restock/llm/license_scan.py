"""License wording in texts, by templates compiled into automata over words.

A template's mandatory wording has to stand in the text word for word; its optional regions may
be missing and its replaceable ones may hold other words. All templates form one automaton. It
starts at every word that can begin a template and follows the text for as long as some
template still fits.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from restock.session import ship_package

# Runs of letters and digits; every sign beyond ASCII counts as a letter. In UTF-8, after lower-casing A to Z.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
ANY = None


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.encode().lower())


@dataclass
class Automaton:
    """Steps from state to state by the words of a text; states are sets of places in the templates."""

    moves: list[dict[bytes | None, set[int]]] = field(default_factory=list)
    skips: list[set[int]] = field(default_factory=list)
    ends: dict[int, int] = field(default_factory=dict)
    states: list[tuple[dict[bytes | None, int], list[int]]] = field(default_factory=list)

    def place(self) -> int:
        self.moves.append({})
        self.skips.append(set())
        return len(self.moves) - 1

    def add_words(self, at: int, words: list[bytes | None]) -> int:
        for word in words:
            after = self.place()
            self.moves[at].setdefault(word, set()).add(after)
            at = after
        return at

    def add_template(self, start: int, number: int, template: str) -> None:
        """Append a template's places behind ``start``; its number marks the last one."""
        # Its first place is its own, so that a missing beginning doesn't lead into another template.
        at, opened = self.place(), []
        self.skips[start].add(at)
        for i, part in enumerate(MARKUP.split(template)):
            if i % 2 == 0:
                at = self.add_words(at, words_of(part))
            elif part == "beginOptional":
                opened.append(at)
            elif part == "endOptional":
                if not opened:
                    raise ValueError(f"an optional region ends before it begins: {template!r}")
                after = self.place()
                self.skips[at].add(after)
                self.skips[opened.pop()].add(after)
                at = after
            elif part.startswith("var;match="):
                after = self.place()
                for phrase in part.removeprefix("var;match=").split("|"):
                    self.skips[self.add_words(at, words_of(phrase))].add(after)
                at = after
            elif part.startswith("var;words="):
                after = self.place()
                self.skips[at].add(after)
                for _ in range(int(part.removeprefix("var;words="))):
                    at = self.add_words(at, [ANY])
                    self.skips[at].add(after)
                at = after
            else:
                raise ValueError(f"unknown markup <<{part}>>")
        if opened:
            raise ValueError(f"an optional region doesn't end: {template!r}")
        self.ends[at] = number

    def finish(self, start: int) -> None:
        """Turn the places into states with one way on for each word; state 0 is the start, 1 the dead end."""
        def closed(places: set[int]) -> frozenset[int]:
            found, waiting = set(places), list(places)
            while waiting:
                new = self.skips[waiting.pop()] - found
                found |= new
                waiting += new
            return frozenset(found)

        known = {closed({start}): 0, frozenset(): 1}
        waiting = list(known)
        self.states = []
        while len(self.states) < len(waiting):
            places = waiting[len(self.states)]
            on_any = set().union(*(self.moves[place].get(ANY, ()) for place in places))
            ways = {}
            for word in {word for place in places for word in self.moves[place]} | {ANY}:
                after = closed(on_any.union(*(self.moves[place].get(word, ()) for place in places)))
                if after not in known:
                    known[after] = len(waiting)
                    waiting.append(after)
                ways[word] = known[after]
            self.states.append((ways, sorted({self.ends[place] for place in places if place in self.ends})))


class LicenseTemplates:
    """``(label, template)`` pairs, ready to be looked for."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.labels = [label for label, _ in templates]
        automaton = Automaton()
        start = automaton.place()
        for number, (_, template) in enumerate(templates):
            automaton.add_template(start, number, template)
        automaton.finish(start)
        self.states = automaton.states
        ways, matched = self.states[0]
        if matched or ways[ANY] != 1:
            raise ValueError("a template has to begin with words of its own")
        self.starters = {word for word in ways if word is not ANY}

    def places(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """Template number, first and last word of every match, the longest one for each template and first word."""
        found = []
        for first in [i for i, word in enumerate(words) if word in self.starters]:
            state, last, ends = 0, first, {}
            while state != 1 and last < len(words):
                ways = self.states[state][0]
                state = ways.get(words[last], ways[ANY])
                ends.update(dict.fromkeys(self.states[state][1], last))
                last += 1
            found += [(number, first, end) for number, end in ends.items()]
        return found


def license_places(text: Column, templates: LicenseTemplates) -> Column:
    """Where license wording stands in whole texts: ``n_words``, ``n_covered`` and ``places``.

    ``places`` lists every match with its ``template`` (number), ``label``, and ``first`` and ``last``
    word, counted from 0; where a template fits in several lengths, the longest counts.
    ``n_covered`` is the number of words within matches. Null and empty texts have no words.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf("struct<n_words: bigint, n_covered: bigint, places: "
                 "array<struct<template: int, label: string, first: bigint, last: bigint>>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = words_of(text.as_py() or "")
            found, covered, upto = templates.places(words), 0, 0
            for _, first, last in found:
                covered += max(last + 1 - max(first, upto), 0)
                upto = max(upto, last + 1)
            rows.append({"n_words": len(words), "n_covered": covered, "places": [
                {"template": number, "label": templates.labels[number], "first": first, "last": last}
                for number, first, last in found]})
        place = pa.struct([("template", pa.int32()), ("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_covered", pa.int64()), ("places", pa.list_(place))]))

    # Several columns are derived from the result; marked like this, a text is scanned once for all of them.
    return scan.asNondeterministic()(text)
