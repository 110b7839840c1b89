"""Operators that discover keys, fields, names and histories, against plain versions on small made-up tables."""

from __future__ import annotations

import json
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from conftest import data_dir
from feedwright.functions.json import parse_document
from feedwright.operators.containment import names_in_texts
from feedwright.operators.inventory import field_inventory
from feedwright.operators.minimal_keys import _with_values, minimal_keys, narrowed
from feedwright.plans import profiles
from feedwright.plans.history import validity_periods


def test_smallest_keys_equal_brute_force(spark):
    draw = random.Random(8)
    for size, spread in ((0, 1), (1, 1), (12, 3), (60, 4), (200, 3)):
        rows = [tuple(None if draw.random() < 0.1 else draw.choice(["a", "A", "b ", "b", "c", "d"][:spread + 2]) for _ in range(4))
                + (draw.randrange(spread), draw.randrange(size)) for _ in range(size)]
        rows += rows[:5]
        names = ["p", "q", "r", "s", "t", "u"]
        distinct = {tuple(v.lower().rstrip() if isinstance(v, str) else v for v in row) for row in rows}
        is_key = lambda chosen: len({tuple(row[i] for i in chosen) for row in distinct}) == len(distinct)
        found: list[tuple[int, ...]] = []
        for n in range(1, 7) if len(distinct) > 1 else ():
            found += [c for c in combinations(range(6), n) if is_key(c) and not any(set(f) <= set(c) for f in found)]
        got = minimal_keys(spark.createDataFrame(rows, "p string, q string, r string, s string, t int, u int"), names)
        assert set(got) == {tuple(names[i] for i in c) for c in found}


def test_narrowing_keeps_only_smallest_sets():
    assert narrowed({0}, 0b011) == {0b001, 0b010}
    assert narrowed({0b001, 0b010}, 0b110) == {0b010, 0b101}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_are_sent_to_the_rows(spark):
    rows = spark.range(9).select(F.col("id").alias("row"), F.array("id").alias("values"))
    pairs = spark.range(1000).select(F.lit(0).alias("set"), (F.col("id") % 9).alias("a"), F.lit(3).cast("long").alias("b"))
    met = _with_values(pairs, rows)
    assert met.count() == 1000
    assert plan(met).count("BuildRight") == 2 and "BuildLeft" not in plan(met)


def walk(value, path, top=True):
    if isinstance(value, dict) and (value or top):
        for key, inner in value.items():
            yield from walk(inner, f"{path}.{key}" if path else key, False)
    elif isinstance(value, list) and (value or top):
        for inner in value:
            yield from walk(inner, f"{path}[]", False)
    else:
        yield path, ("null" if value is None else "boolean" if isinstance(value, bool) else "string" if isinstance(value, str)
                     else "object" if value == {} and isinstance(value, dict) else "array" if isinstance(value, list) else "number")


def inventory(texts):
    values, lines = Counter(), Counter()
    for text in texts:
        found = list(walk(json.loads(text), ""))
        values.update(found)
        lines.update(set(found))
    return {(*k, n, lines[k]) for k, n in values.items()}


def test_every_field_at_every_depth(spark):
    texts = ['{"a":{"b":[1,"x",null,{"c":[]},[[2.5]],{}]},"A":true}', '[{"a":1},{"a":2},[]]', "{}", "[]", '{"a":{},"b.c":"","é":1e3}', '{"a":null}']
    docs = spark.createDataFrame([(t,) for t in texts + ["42"]], "payload string").select(parse_document("payload").alias("doc")).filter("doc is not null")
    assert {tuple(r) for r in field_inventory(docs).collect()} == inventory(texts)
    assert field_inventory(docs.limit(0)).isEmpty()


def test_documents_are_searched_once_unless_deeper_than_the_first(spark):
    for last, readings in (('{"a":2}', 1.5), ('{"a":[[{"b":[3]}]]}', 9)):
        texts = ['{"a":1}'] * 3999 + [last]
        seen = spark.sparkContext.accumulator(0)

        def read(text):
            seen.add(1)
            return text

        lines = spark.createDataFrame([(t,) for t in texts], "payload string").coalesce(1)
        docs = lines.select(F.udf(read, "string")("payload").alias("payload")).select(parse_document("payload").alias("doc"))
        assert {tuple(r) for r in field_inventory(docs).collect()} == inventory(texts)
        assert seen.value < readings * len(texts)


def test_inventory_of_the_exports(spark):
    folder = data_dir("odd")
    got = profiles.feed_field_inventory(spark, folder).collect()
    for feed, table in (("users", "user_feed"), ("receipts", "receipt_feed")):
        lines = spark.read.parquet(f"{folder}/{table}.parquet").select("payload").collect()
        valid = []
        for (text,) in lines:
            text = text.removeprefix("﻿")
            try:
                if isinstance(json.loads(text), (dict, list)):
                    valid.append(text)
            except ValueError:
                pass
        assert {tuple(r)[1:5] for r in got if r.feed == feed} == inventory(valid)
    mapped = {(r.feed, r.path, r.type): (r.column_name, r.type_fits) for r in got}
    assert mapped["receipts", "rewardsReceiptItemList[].barcode", "string"] == ("barcode", True)
    assert mapped["users", "active", "string"] == ("is_active", False)


def test_names_in_texts_equal_all_pairs(spark):
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abé", k=draw.randint(1, 9)))
    names, texts = [word() for _ in range(60)], [" ".join(word() for _ in range(draw.randint(0, 6))) for _ in range(120)]
    parts = lambda s: {s[i:i + 3] for i in range(len(s) - 2)}
    expected = {(t, n, len(parts(n) & parts(t)) / len(parts(n))) for t in texts for n in names if parts(n) and len(parts(n) & parts(t)) >= 0.8 * len(parts(n))}
    got = names_in_texts(spark.createDataFrame([(n,) for n in names * 2], "name string"), spark.createDataFrame([(t,) for t in texts * 2], "text string"))
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) > 20
    assert "Exchange" not in plan(got).split("Join")[0]  # pairs are judged where they meet


def test_one_version_is_valid_at_any_moment(spark):
    draw = random.Random(10)
    rows = [(i, draw.choice(["a", "A ", "b", None]), draw.choice([None, *range(12)]), draw.choice(["x", "X", "y"])) for i in range(150)]
    expected = []
    for name in "ab":
        latest = {}
        for line, key, date, value in rows:
            if key and key.strip().lower() == name:
                latest[date] = (line, value.lower())
        merged: list[list] = []
        for date in sorted(latest, key=lambda d: -1 if d is None else d):
            line, value = latest[date]
            if merged and merged[-1][4] == value:
                merged[-1][3] = date
            else:
                if merged:
                    merged[-1][2] = date
                merged.append([line, date, None, date, value])
        expected += [tuple(m[:4]) for m in merged]
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, "line_id long, key string, date int, value string").repartition(3)
        got = validity_periods(df, "key", "date", ["line_id"], ["value"]).select("line_id", "valid_from", "valid_to", "last_date").collect()
        assert {tuple(r) for r in got} == set(expected) and len(got) == len(expected)
