"""License wording in small made-up documents."""

from __future__ import annotations

import pytest

from feedwright.llm.license_scan import Wording, scan_licenses
from feedwright.llm.license_templates import LICENSES

SCHEMA = "doc_id long, text string, n_words string, matches string"
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH
THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def found(spark, texts, wordings):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    scanned = scan_licenses(spark.createDataFrame(rows, SCHEMA).repartition(3), wordings)
    assert scanned.columns == ["doc_id", "n_words", "matches"]
    return {r.doc_id: (r.n_words, [tuple(m) for m in r.matches]) for r in scanned.collect()}


def test_optional_and_replaceable_regions(spark):
    wordings = [("a", "made by<<beginOptional>> the<<beginOptional>> good<<endOptional>> people<<endOptional>> of <<var;words=1-2>> town"),
                ("b", "Made by")]
    texts = ["MADE by of x town", "made by the people of x-y town", "made by the good people of x town, town.", "made by good people of x town",
             "made by of town", "made by of a b c town", None, "", "...", "made", "of x town made", "é made by of ß town " + "z " * 5000]
    got = found(spark, texts, wordings)
    first = {i: [m for m in matches if m[0] == "a"] for i, (_, matches) in got.items()}
    assert first == {0: [("a", 0, 0, 4)], 1: [("a", 0, 0, 7)], 2: [("a", 0, 0, 8)], 3: [], 4: [], 5: [], 6: [], 7: [], 8: [], 9: [], 10: [],
                     11: [("a", 0, 1, 5)]}
    assert {i for i, (_, matches) in got.items() if ("b", 1, 0, 1) in matches} == {0, 1, 2, 3, 4, 5}
    assert [got[i][0] for i in (0, 6, 7, 8, 9, 11)] == [5, 0, 0, 0, 1, 5006]


def test_whole_licenses_need_every_fixed_word(spark):
    texts = [MIT, MIT.replace("hereby", "herewith"), "See below.\n" + MIT.replace("AUTHORS OR COPYRIGHT HOLDERS", "X. CONSORTIUM"), MIT + MIT,
             "This work is licensed under the GNU General Public License, version 3.", "GNU General Public Licence, version 3"]
    got = {i: [(m[0], m[2]) for m in matches] for i, (_, matches) in found(spark, texts, LICENSES).items()}
    assert got == {0: [("mit", 0)], 1: [], 2: [("mit", 2)], 3: [("mit", 0), ("mit", len(MIT.replace("/", " ").split()))], 4: [("gpl-3", 6)], 5: []}


def test_repeated_places_and_empty_tables(spark):
    assert [m[2] for m in found(spark, ["cc by nc CC-BY-NC cc by cc by nc"], [("x", "cc by nc")])[0][1]] == [0, 3, 8]
    assert found(spark, [], LICENSES) == {}


def test_templates_that_cannot_be_compiled():
    for template in ("<<var;words=1-2>> license", "one", "a b <<beginOptional>> c", "a b <<endOptional>>"):
        with pytest.raises(ValueError):
            Wording(template)
            Wording(template).first_pairs()
