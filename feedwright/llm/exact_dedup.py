"""Exact deduplication of an arriving batch against an immutable snapshot.

The snapshot's text digests are summarised once in static binary-fuse filters, one per
digest bucket. Arriving digests are first grouped among themselves; the filters then
screen the groups. Only the positives meet the exact snapshot digests of their bucket,
where the texts themselves are compared byte by byte, so a false positive or a digest
collision never merges two texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.operators.checkpoints import ensure_checkpoint_dir

# Digests per filter, on average; the number of filters grows with the snapshot.
FILTER_KEYS = 50_000
BLANKS = " \t\n\x0b\x0c\r"


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed * 0x9E3779B97F4A7C15 & (2**64 - 1))
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots per key, in three neighbouring segments of the table."""
    first = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    within = np.stack([h, h >> np.uint64(18), h >> np.uint64(36)]) & np.uint64(segment - 1)
    return ((first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(segment) + within).astype(np.int64)


def build_fuse_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """Seed, segment length, segment count and 16-bit fingerprints for distinct 64-bit ``keys``.

    Keys are peeled in rounds: each round takes every key that is alone in one of its
    slots. Fingerprints are then set in reverse order. A seed that leaves keys unpeeled
    is replaced by the next one.
    """
    n = max(len(keys), 1)
    segment = 1 << max(2, int(np.log(n) / np.log(3.33) + 2.25))
    segments = max(1, -(-int(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2))) + 32) // segment))
    for seed in range(1, 1000):
        h = _mix(keys, seed)
        slots, size = _slots(h, segment, segments), (segments + 2) * segment
        count, total = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for s in slots:
            np.add.at(count, s, 1)
            np.add.at(total, s, np.arange(len(keys)))
        left, order = len(keys), []
        while left:
            alone = np.flatnonzero(count == 1)
            peeled, at = np.unique(total[alone], return_index=True)
            if not len(peeled):
                break
            order.append((peeled, alone[at]))
            left -= len(peeled)
            for s in slots[:, peeled]:
                np.subtract.at(count, s, 1)
                np.subtract.at(total, s, peeled)
        if left:
            continue
        table, prints = np.zeros(size, np.uint16), (h & np.uint64(0xFFFF)).astype(np.uint16)
        for peeled, own in reversed(order):
            a, b, c = slots[:, peeled]
            table[own] = prints[peeled] ^ table[a] ^ table[b] ^ table[c] ^ table[own]
        return seed, segment, segments, table.tobytes()
    raise ValueError("keys are not distinct")


def in_fuse_filter(keys: np.ndarray, seed: int, segment: int, segments: int, table: bytes) -> np.ndarray:
    """True for every key the filter was built from, and for about one other in 65,000."""
    h = _mix(keys, seed)
    a, b, c = _slots(h, segment, segments)
    prints = np.frombuffer(table, np.uint16)
    return (prints[a] ^ prints[b] ^ prints[c]) == (h & np.uint64(0xFFFF)).astype(np.uint16)


def _digest_key(digest: str) -> Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """One binary-fuse filter per digest bucket of ``groups`` (distinct digests in ``text_sha256``)."""
    def build(frame: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(frame["key"].to_numpy(np.int64)).astype(np.uint64)
        return pd.DataFrame([(frame["bucket"].iloc[0], *build_fuse_filter(keys))],
                            columns=["bucket", "seed", "segment", "segments", "prints"])

    keyed = groups.select(_digest_key("text_sha256").alias("key"))
    return (keyed.withColumn("bucket", F.pmod("key", F.lit(buckets)))
            .groupBy("bucket").applyInPandas(build, "bucket long, seed long, segment long, segments long, prints binary"))


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """``groups`` with a boolean ``screened``: false only for digests that the snapshot cannot hold."""
    fields = groups.columns

    def probe(frame: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        keys = frame["_key"].to_numpy(np.int64).astype(np.uint64)
        hit = np.zeros(len(frame), dtype=bool)
        if len(held) and len(frame):
            f = held.iloc[0]
            hit = in_fuse_filter(keys, int(f.seed), int(f.segment), int(f.segments), f.prints)
        return frame[fields].assign(screened=hit)

    keyed = groups.withColumn("_key", _digest_key("text_sha256")).withColumn("bucket", F.pmod("_key", F.lit(buckets)))
    schema = groups.schema.add("screened", "boolean")
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(probe, schema)


def normalised(text: str = "text") -> Column:
    """The text without its blanks; NULL reads as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), BLANKS, "")


def duplicate_groups(docs: DataFrame, in_snapshot: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical without white space. Of equal texts, the one with
    the most characters stays, then the smallest id. ``in_snapshot`` tells archived
    documents from arriving ones; it decides how texts meet, never the result. NULL
    and blank texts are equal to each other. Ids must be distinct.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    digests = docs.select(F.col(doc_id).alias("doc_id"), F.sha2(normalised(text), 256).alias("text_sha256"),
                          F.length(F.coalesce(F.col(text), F.lit(""))).alias("_n"),
                          F.coalesce(in_snapshot, F.lit(False)).alias("_old")).checkpoint()
    best = F.min(F.struct((-F.col("_n")).alias("n"), F.col("doc_id").alias("id")))
    side = lambda old: (digests.filter(F.col("_old") == old).groupBy("text_sha256")
                        .agg(best.alias("best"), F.count("*").alias("size")))
    held, arrived = side(True).checkpoint(), side(False)
    # Neither side may gather in few buckets: a first load has all its documents on one side.
    buckets = digests.count() // FILTER_KEYS + 1
    screened = screen(arrived, snapshot_filters(held, buckets), buckets).checkpoint()

    met = (screened.filter("screened").select("text_sha256", F.col("best").alias("new_best"), F.col("size").alias("new_size"))
           .join(held.select("text_sha256", "best", "size"), "text_sha256").checkpoint())
    # Byte check: one row per side of each meeting fetches its text; both must be the same text.
    sides = met.select("text_sha256", F.explode(F.array("best.id", "new_best.id")).alias("doc_id"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), normalised(text).alias("_text"))
    same = (texts.join(sides, "doc_id").groupBy("text_sha256")
            .agg((F.min("_text") == F.max("_text")).alias("same")).filter("same").select("text_sha256"))
    merged = (met.join(same, "text_sha256")
              .select("text_sha256", F.least("best", "new_best").alias("best"), (F.col("size") + F.col("new_size")).alias("size"))
              .checkpoint())
    both = (held.select("text_sha256", F.lit(True).alias("_old"), "best", "size")
            .unionByName(screened.select("text_sha256", F.lit(False).alias("_old"), "best", "size")))
    groups = (both.join(merged.select("text_sha256", F.col("best").alias("b"), F.col("size").alias("s")), "text_sha256", "left")
              .select("text_sha256", "_old", F.coalesce("b.id", "best.id").alias("keep_id"), F.coalesce("s", "size").alias("group_size")))
    return (digests.join(groups, ["text_sha256", "_old"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame, in_snapshot: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    gone = duplicate_groups(docs, in_snapshot, doc_id, text).filter(~F.col("kept")).select(F.col("doc_id").alias(doc_id))
    return docs.join(gone, doc_id, "left_anti")
