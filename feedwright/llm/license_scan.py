"""License wording in documents, found by token automata that are compiled from template markup.

A template's optional regions may be left out and its replaceable regions hold any words; all
its other words must stand in the text, in order and without others between them. Each template
becomes an automaton over words. It runs only where two words of a text can be its first two,
and compares the words themselves.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from feedwright.llm.terms import Terms, terms_of
from feedwright.llm.textbytes import window_hashes, with_text_columns

MARKUP = re.compile(r"(<<(?:beginOptional|endOptional|var;words=\d+-\d+)>>)")
ANY = None


class Wording:
    """One template: the words to read, and the places that each place reaches without reading."""

    def __init__(self, template: str):
        self.words: list[bytes | None] = []
        skips: list[tuple[int, int]] = []
        opened: list[int] = []
        for part in MARKUP.split(template):
            if part == "<<beginOptional>>":
                opened.append(len(self.words))
            elif part == "<<endOptional>>":
                if not opened:
                    raise ValueError("an optional region ends that never began")
                skips.append((opened.pop(), len(self.words)))
            elif part.startswith("<<var;"):
                least, most = map(int, re.findall(r"\d+", part))
                end = len(self.words) + most
                skips += [(at, end) for at in range(len(self.words) + least, end)]
                self.words += [ANY] * most
            else:
                found = terms_of(pa.array([part]))
                self.words += [found.word(i) for i in range(len(found.starts))]
        if opened:
            raise ValueError("an optional region never ends")
        self.reach = [{at} for at in range(len(self.words) + 1)]
        for start, end in sorted(skips, reverse=True):
            self.reach[start] |= self.reach[end]

    def first_pairs(self) -> set[tuple[bytes, bytes]]:
        """All pairs of words that a text with this wording can begin with."""
        end = len(self.words)
        places = [(p, q) for p in self.reach[0] for q in (self.reach[p + 1] if p < end else {end})]
        if any(end in place or ANY in (self.words[place[0]], self.words[place[1]]) for place in places):
            raise ValueError("a template must begin with two fixed words")
        return {(self.words[p], self.words[q]) for p, q in places}

    def end_at(self, text: Terms, start: int, stop: int) -> int | None:
        """The last word of the longest match that begins with word ``start``, before ``stop``."""
        places, found = self.reach[0], None
        for at in range(start, stop):
            word, after = text.word(at), set()
            for p in places:
                if p < len(self.words) and self.words[p] in (ANY, word):
                    after |= self.reach[p + 1]
            if not after:
                break
            if len(self.words) in after:
                found = at
            places = after
        return found


def _pair_hash(pair: tuple[bytes, bytes]) -> int:
    words = terms_of(pa.array([b" ".join(pair).decode()]))
    return int(window_hashes(words.hashes, words.rows, 2)[0][0])


def scan_licenses(docs: DataFrame, wordings: Sequence[tuple[str, str]], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``matches``.

    ``wordings`` are pairs of label and template. ``matches`` lists every place where one of them
    stands: ``label``, ``wording`` (its number in ``wordings``), ``first`` and ``last`` word, from 0.
    Of several matches of one template at one place, the longest counts. NULL and texts without
    words have none; repeated documents are scanned one by one.
    """
    compiled = [Wording(template) for _, template in wordings]
    labels = [label for label, _ in wordings]
    begins: dict[int, list[int]] = defaultdict(list)
    for number, wording in enumerate(compiled):
        for pair in wording.first_pairs():
            begins[_pair_hash(pair)].append(number)
    known = np.array(sorted(begins), np.uint64)

    def places(words: Terms, n_rows: int) -> Iterator[tuple[int, dict]]:
        ends = np.searchsorted(words.rows, np.arange(n_rows), "right")
        pairs, first = window_hashes(words.hashes, words.rows, 2)
        for at in np.flatnonzero(np.isin(pairs, known)):
            start = int(first[at])
            row = int(words.rows[start])
            begin = int(ends[row - 1]) if row else 0
            for number in begins[int(pairs[at])]:
                last = compiled[number].end_at(words, start, int(ends[row]))
                if last is not None:
                    yield row, {"label": labels[number], "wording": number, "first": start - begin, "last": last - begin}

    def scan(column: pa.Array) -> list:
        words = terms_of(column)
        found: list[list] = [[] for _ in range(len(column))]
        for row, match in places(words, len(column)):
            found[row].append(match)
        return [np.bincount(words.rows, minlength=len(column)), found]

    match = StructType([StructField("label", StringType()), StructField("wording", IntegerType()),
                        StructField("first", LongType()), StructField("last", LongType())])
    fields = [StructField("n_words", LongType()), StructField("matches", ArrayType(match))]
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return with_text_columns(slim, "text", fields, scan).drop("text")
