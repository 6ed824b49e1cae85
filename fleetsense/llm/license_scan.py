"""Licence wording in texts, by templates with optional and replaceable regions.

A template is the wording of a licence or notice.  ``[[...]]`` marks words that may be absent, and
``{{...}}`` marks a place for other words: ``{{0-12}}`` takes any words of that number, ``{{version|v}}``
one of the words listed.  A template is compiled to an automaton over words, which accepts a
stretch of text only if all other words are there, in order and without others between them.

Texts are compared word by word: ASCII letters in lower case, words parted by ASCII characters that are
neither letters nor digits.  Case, line breaks and punctuation therefore play no part.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsense.llm.arrow_rows import map_rows
from fleetsense.llm.license_templates import PHRASES, TEMPLATES

REGION = re.compile(r"\[\[|\]\]|\{\{[^}]*\}\}")
COUNT = re.compile(r"(\d+)-(\d+)")
# Lower case for letters, a space for everything in ASCII that is no letter or digit.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
PLACES = "array<struct<kind: string, label: string, start: bigint, stop: bigint>>"


def text_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Template:
    """The automaton of one template.

    State ``i`` waits for the word that ``wanted[i]`` describes: a set of words, or None for any word.
    ``skips[i]`` has the states that can be reached from there without a word.
    """

    def __init__(self, markup: str) -> None:
        self.wanted: list[frozenset[bytes] | None] = []
        jumps: list[tuple[int, int]] = []
        opened: list[int] = []
        # Regions before the first fixed word decide nothing, as the wording is looked for anywhere.
        at = 0
        for region in [*REGION.finditer(markup), None]:
            self.wanted += [frozenset([w]) for w in text_words(markup[at:region.start() if region else None])]
            if region is None:
                break
            at, mark = region.end(), region.group()
            if mark == "[[":
                opened.append(len(self.wanted))
            elif mark == "]]":
                jumps.append((opened.pop(), len(self.wanted)))
            elif count := COUNT.fullmatch(mark[2:-2]):
                least, most = map(int, count.groups())
                start = len(self.wanted)
                self.wanted += [None] * most
                jumps += [(i, start + most) for i in range(start + least, start + most)]
            else:
                self.wanted.append(frozenset(text_words(mark[2:-2])))
        self.final = len(self.wanted)
        self.skips = [{i} for i in range(self.final + 1)]
        for start, stop in sorted(jumps, reverse=True):
            self.skips[start] |= self.skips[stop]
        # The first words that are always there, one after the other: only where they stand can the wording begin.
        first = min(set(range(self.final)) - {i for a, b in jumps for i in range(a, b)}, default=0)
        stop = first
        inner = {a for a, _ in jumps} | {b for _, b in jumps if b > first}
        while stop < self.final and self.wanted[stop] and len(self.wanted[stop]) == 1 and (stop == first or stop not in inner):
            stop += 1
        if stop == first:
            raise ValueError("a template must begin with a fixed word")
        self.first = first
        self.anchor = b" " + b" ".join(next(iter(w)) for w in self.wanted[first:stop]) + b" "
        self.steps: dict[tuple[frozenset[int], bytes], frozenset[int]] = {}

    def step(self, states: frozenset[int], word: bytes) -> frozenset[int]:
        """States after one more word; an automaton keeps the steps that it has worked out."""
        known = self.steps.get((states, word))
        if known is None:
            moved = [i + 1 for i in states if i < self.final and (self.wanted[i] is None or word in self.wanted[i])]
            known = frozenset().union(*[self.skips[i] for i in moved])
            if len(self.steps) < 100_000:
                self.steps[states, word] = known
        return known

    def match(self, words: list[bytes], start: int) -> int | None:
        """Where the longest wording that begins at ``start`` ends, or None."""
        states, found = frozenset(self.skips[self.first]), None
        for i in range(start, len(words)):
            states = self.step(states, words[i])
            if not states:
                break
            if self.final in states:
                found = i + 1
        return found


@lru_cache(maxsize=8)
def _compiled(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, Template]]:
    return [(label, Template(markup)) for label, markup in templates]


def _starts(joined: bytes, phrase: bytes):
    """Word numbers at which a phrase, with a space on both sides, stands in the joined words."""
    at, number, counted = joined.find(phrase), 0, 0
    while at >= 0:
        number += joined.count(b" ", counted, at)
        counted = at
        yield number
        at = joined.find(phrase, at + 1)


def license_places(words: list[bytes], phrases: dict[str, str], templates: tuple[tuple[str, str], ...]) -> list[tuple[str, str, int, int]]:
    """``(kind, label, start, stop)`` of all phrases and accepted templates, as word numbers from 0."""
    joined = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in phrases.items():
        length = len(phrase.split())
        found += [("phrase", label, i, i + length) for i in _starts(joined, b" " + phrase.encode() + b" ")]
    for label, template in _compiled(templates):
        free_from = 0
        for i in _starts(joined, template.anchor):
            if i >= free_from and (stop := template.match(words, i)) is not None:
                found.append(("template", label, i, stop))
                free_from = stop
    return sorted(found, key=lambda p: (p[2], p[3], p[0], p[1]))


def scan_licenses(documents: DataFrame, templates: dict[str, list[str]] | None = None,
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``places`` and ``covered_words`` of every document.

    A place has its ``kind`` (``phrase``, or ``template`` for wording that a template accepts), ``label``, and
    word numbers from ``start`` up to ``stop``, which is not included.  ``covered_words`` counts the words inside
    any place.  ``templates`` has the markup of each label, ``phrases`` the label of each phrase of lower-case words.

    A null text counts as empty and has no places.  One row per input row, repeated rows and null ids
    included; other columns are ignored.
    """
    listed = tuple((label, markup) for label, several in (templates or TEMPLATES).items() for markup in several)
    phrases = PHRASES if phrases is None else phrases
    kind = documents.schema["doc_id"].dataType.simpleString()

    def make():
        def scan(row: tuple):
            words = text_words(row[1] or "")
            places = license_places(words, phrases, listed)
            covered = end = 0
            for _, _, start, stop in places:
                covered += max(0, stop - max(start, end))
                end = max(end, stop)
            yield row[0], len(words), [dict(zip(("kind", "label", "start", "stop"), p)) for p in places], covered
        return scan

    return map_rows(documents.select("doc_id", "text"), make,
                    f"doc_id {kind}, n_words bigint, places {PLACES}, covered_words bigint")


def license_summary(scanned: DataFrame) -> DataFrame:
    """Per document the phrases found, where they begin, the labels of phrases and of all places, and the
    share of the words that lie inside licence wording."""
    phrases = F.filter("places", lambda p: p["kind"] == "phrase")
    starts = F.transform(phrases, lambda p: p["start"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return scanned.select(
        "doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("covered_words") / F.col("n_words")).otherwise(0.0).alias("score"))
