"""Names that appear, exactly or nearly, in texts: a set-similarity join on three-character pieces.

A name is found in a text when the text holds at least a given share of the name's pieces. So it
must hold one of any few of them, if only so many are picked that the rest alone would not do.
Picking each name's rarest pieces keeps the lists that are joined short, and no match is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tidy(text: Column) -> Column:
    """Lower case, every run of spaces, tabs and line breaks one space, none at the ends."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def pieces(text: Column) -> Column:
    """The different runs of three characters of a text, spaces included."""
    chars, n = F.split(text, ""), F.char_length(text) - 2
    three = F.transform(F.arrays_zip(*(F.slice(chars, i, n).alias(str(i)) for i in (1, 2, 3))), lambda c: F.concat(c["1"], c["2"], c["3"]))
    return F.when(n > 0, F.array_distinct(three)).otherwise(F.array().cast("array<string>"))


def names_in_texts(names: DataFrame, texts: DataFrame, least: float = 0.8) -> DataFrame:
    """``text``, ``name`` and ``similarity`` of every pair of which the text holds at least ``least`` of the name's pieces.

    Both tables have one column of tidied strings, ``name`` and ``text``; repeats count once.
    Names without a piece are found nowhere.
    """
    held = texts.distinct().select("text", F.explode(pieces(F.col("text"))).alias("piece"))
    common = held.groupBy("piece").agg(F.count("*").alias("n"))
    parts = names.distinct().select("name", pieces(F.col("name")).alias("parts")).filter(F.size("parts") > 0)
    # A name of n pieces needs ceil(least * n) of them, so one of its n - ceil(least * n) + 1 rarest is in the text.
    ranked = (parts.select("name", "parts", F.explode("parts").alias("piece")).join(common, "piece", "left").groupBy("name", "parts")
              .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "piece"))).alias("p")))
    spare = F.size("parts") - F.ceil(F.size("parts") * F.lit(least) - F.lit(1e-9)).cast("int") + 1
    rare = ranked.select("name", "parts", F.slice("p", F.lit(1), spare)["piece"].alias("rare"))
    met = held.join(rare.select("*", F.explode("rare").alias("piece")), "piece")
    # A pair meets once for each rare piece in the text and counts at the first, so it is judged where it meets and never shuffled.
    inside = lambda pieces: F.filter(pieces, lambda piece: F.contains(F.col("text"), piece))
    similarity = F.size(inside("parts")) / F.size("parts")
    return (met.filter(F.get(inside("rare"), F.lit(0)) == F.col("piece")).select("text", "name", similarity.alias("similarity"))
            .filter(F.col("similarity") >= least))
