"""Operators against brute-force answers on rows the tests build, odd rows included."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from feedwright.operators.components import connected_components
from feedwright.operators.constraints import unique_violations
from feedwright.operators.joins import flag_matches, keys_not_in, lookup, unmatched_rows
from feedwright.operators.keys import distinct_rows, key_frequency
from feedwright.operators.sketches import heavy_hitters
from feedwright.sources.store import TableStore


def test_counting_repeated_keys_takes_one_shuffle_and_finds_the_same(spark):
    rows = [("AB", 1), ("ab ", 1), ("ab", 2), (" ab", 1), (None, 1), (None, 1), (None, None), ("", None), (" ", None), ("x", 3), ("x", 3), ("x", 3)]
    df = spark.createDataFrame(rows, "k string, pos int")
    for keys, want in ((["k"], [2, 3, 3, 3]), (["k", "pos"], [2, 2, 2, 3])):
        counted = unique_violations(df, keys, texts=False)
        assert sorted(r.rows for r in counted.collect()) == sorted(r.rows for r in unique_violations(df, keys).collect()) == want
        plan = unique_violations(df, keys, texts=False)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
    assert unique_violations(df.filter("pos > 9"), ["k"], texts=False).isEmpty()


def test_frequency_folds_text_and_keeps_null_group(spark):
    df = spark.createDataFrame([("AB",), ("ab ",), ("ab",), (" ab",), (None,), (None,)], "k string")
    got = {r.k: r.lines for r in key_frequency(df, ["k"]).collect()}
    assert got == {"AB": 3, " ab": 1, None: 2}


def test_distinct_rows_keeps_smallest_member(spark):
    df = spark.createDataFrame([("X", "b"), ("x ", "B"), ("y", None)], "a string, b string")
    got = sorted(tuple(r) for r in distinct_rows(df, ["a", "b"], {"n": F.lit(1)}).collect())
    assert got == [("X", "b", 2), ("y", None, 1)]


def test_heavy_hitters_against_exact_counts(spark):
    rnd = random.Random(7)
    # One key holds a third of the rows; a few hold about 1-2%; a long tail holds the rest.
    keys = ["hot"] * 3000 + [f"warm{i}" for i in range(5) for _ in range(150)]
    keys += [f"cold{rnd.randrange(4000)}" for _ in range(5250)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(5)
    got = {r.k: r.n for r in heavy_hitters(df, "k", 0.01, count_name="n").collect()}
    exact = Counter(keys)
    n = len(keys)
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_components_against_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    links = [(n, f"k{rnd.randrange(150)}") for n in nodes for _ in range(rnd.randrange(0, 3))]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in links:
        if k in by_key:
            a, b = find(n), find(by_key[k])
            parent[max(a, b)] = min(a, b)
        else:
            by_key[k] = n
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in groups.values() for n in members}
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    link_df = spark.createDataFrame(links or [("n000", "k")], "node string, link string")
    got = {r.node: r.component_id for r in connected_components(node_df, link_df, "node", "link").collect()}
    assert got == want


def test_store_publishes_all_or_nothing(spark, scratch):
    store = TableStore(spark, f"{scratch}/store-test")
    assert store.versions("t") is None
    first = store.write_version("t", spark.range(3))
    store.publish({"t": ("replace", [first])})
    unpublished = store.write_version("t", spark.range(100))
    assert store.read("t", spark.range(0).schema).count() == 3
    store.publish({"t": ("append", [store.write_version("t", spark.range(2))])})
    assert store.read("t", spark.range(0).schema).count() == 5
    store.reset(["t"])
    assert store.read("t", spark.range(0).schema).count() == 0
    assert spark.read.parquet(unpublished).count() == 100


def test_joins_with_null_keys_against_brute_force(spark):
    rng = random.Random(7)
    codes = ["A", "a ", "B", None]
    child = [(i, rng.choice(codes), rng.choice(codes)) for i in range(300)]
    parent = [("a", "A"), ("b", None), (None, "b"), ("B", "b "), ("a", "A ")]
    c = spark.createDataFrame(child, "id int, x string, y string")
    p = spark.createDataFrame(parent, "px string, py string")
    fold = lambda v: None if v is None else v.rstrip().lower()
    keys = {(fold(x), fold(y)) for x, y in parent if x is not None and y is not None}
    hit = {i: x is not None and y is not None and (fold(x), fold(y)) in keys for i, x, y in child}

    flagged = {r.id: r.matched for r in flag_matches(c, p, ["x", "y"], ["px", "py"]).collect()}
    assert flagged == hit
    assert sorted(r.id for r in unmatched_rows(c, p, ["x", "y"], ["px", "py"]).collect()) == \
        sorted(i for i in hit if not hit[i])
    found = lookup(c, p, ["x", "y"], ["px", "py"], [p["px"].alias("found")]).collect()
    per_parent = Counter((fold(x), fold(y)) for x, y in parent if x is not None and y is not None)
    assert len(found) == sum(per_parent[(fold(x), fold(y))] if hit[i] else 1 for i, x, y in child)
    assert list(flag_matches(c, p, ["x", "y"], ["px", "py"]).columns) == ["id", "x", "y", "matched"]


def test_null_keys_are_spread_over_partitions(spark):
    # Small test rows: keep every shuffle partition (no broadcast, no merging).
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        c = spark.createDataFrame([(i, None) for i in range(400)], "id int, x string")
        p = spark.createDataFrame([("a",)], "px string")
        out = unmatched_rows(c, p, ["x"], ["px"]).select(F.spark_partition_id().alias("part"))
        parts = {r.part for r in out.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(parts) > 1


def _not_in(child, parent):
    fold = lambda v: None if v is None else v.rstrip().lower()
    if not parent:
        return sorted(i for i, _ in child)
    if any(p is None for p in parent):
        return []
    keys = {fold(p) for p in parent}
    return sorted(i for i, k in child if k is not None and fold(k) not in keys)


def test_not_in_follows_sql_null_rules(spark):
    child = [(1, "a"), (2, "B "), (3, None), (4, "c"), (5, "C")]
    cases = [["A", "b"], ["A", None], [], ["x"]]
    c = spark.createDataFrame(child, "id int, k string")
    for parent in cases:
        p = spark.createDataFrame([(v,) for v in parent], "pk string")
        got = sorted(r.id for r in keys_not_in(c, p, "k", "pk").collect())
        assert got == _not_in(child, parent), parent
