"""Ranked search over whole texts with bit-sliced Bloom signatures.

The index keeps documents of similar length together in groups. A group's signature has a row of
bits per hash position (a slice) and a column per document; a document sets a few positions for
every term, and further ones when the term occurs more often. The slices of a query term, combined,
mark at least all documents that hold it. Weighing the marks by the most that such a term can add
to a score gives an upper bound for every document of the group at once.

A search scores the documents with the highest bounds exactly. The lowest of the scores that
would make the list is then a proven threshold: documents whose bound is below it are left out,
and all others are read and scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedwright.llm.blocks import Best, NONE, answers_by_block
from feedwright.llm.terms import terms_of
from feedwright.llm.textbytes import BASE, mix, slices
from feedwright.operators.checkpoints import ensure_checkpoint_dir
from feedwright.sources.store import new_folder

GROUP = 64
# Slices per entry of the fullest document, at least; entries per term are three.
ROOM, MOST_SLICES = 10, 2**21
# A document marks a term again when it occurs at least this often.
OFTEN = (1, 2, 3, 5, 9)
ITEM_BLOCK = 256
# Documents scored exactly for the threshold, as a multiple of those wanted.
FIRST = 5

INDEX = "ids binary, sizes binary, n_docs long, n_terms long, slices binary, terms binary, held binary"


def _places(hashes: np.ndarray, level: int | np.ndarray, width: int) -> np.ndarray:
    """The three slices of each term at a level of frequency."""
    spread = mix(hashes + np.uint64(BASE) * np.asarray(level, np.uint64) + np.uint64(1))
    return np.stack([(spread >> np.uint64(21 * i)) % np.uint64(width) for i in range(3)]).astype(np.int64)


def _group_row(rows: np.ndarray, ids: np.ndarray, sizes: np.ndarray, of: np.ndarray, hashes: np.ndarray, tf: np.ndarray) -> list:
    """The signature of the documents ``rows``, given the distinct terms of all documents."""
    column = np.full(len(ids), -1)
    column[rows] = np.arange(len(rows))
    mine = column[of] >= 0
    of, hashes, tf = column[of[mine]], hashes[mine], tf[mine]
    levels = [tf >= least for least in OFTEN]
    fullest = int(np.bincount(of, weights=sum(level.astype(np.int64) for level in levels)).max())
    width = min(1 << max(ROOM * fullest - 1, 1).bit_length(), MOST_SLICES)
    bits = np.zeros((width, len(rows)), bool)
    for level, fits in enumerate(levels):
        for place in _places(hashes[fits], level, width):
            bits[place, of[fits]] = True
    return [ids[rows].tobytes(), sizes[rows].tobytes(), len(rows), int(sizes[rows].sum()), np.packbits(bits, axis=1).tobytes()]


def index_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the signatures of all documents to the shared folder and return them.

    Documents without terms, NULL texts among them, are not in the index. One row per group of
    documents; the first of each slice of the table also counts the documents that hold each term.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = part.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
                words = terms_of(part.column("text"))
                if not len(words.hashes):
                    continue
                sizes = np.bincount(words.rows, minlength=len(ids)).astype(np.int64)
                _, first, tf = np.unique(mix(words.hashes + words.rows.astype(np.uint64) * np.uint64(BASE)), return_index=True, return_counts=True)
                of, hashes = words.rows[first], words.hashes[first]
                terms, held = np.unique(hashes, return_counts=True)
                by_size = np.argsort(sizes, kind="stable")[np.count_nonzero(sizes == 0):]
                counts = [terms.tobytes(), held.astype(np.int64).tobytes()]
                out = []
                for at in range(0, len(by_size), GROUP):
                    out.append(_group_row(by_size[at:at + GROUP], ids, sizes, of, hashes, tf) + counts)
                    counts = [b"", b""]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.binary()] * 2 + [pa.int64()] * 2 + [pa.binary()] * 3)],
                                                 ["ids", "sizes", "n_docs", "n_terms", "slices", "terms", "held"])

    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_folder(f"{spark.sparkContext.getCheckpointDir()}/signatures")
    slim = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter("id is not null")
    slim.mapInArrow(index, INDEX).write.parquet(folder)
    return spark.read.schema(INDEX).parquet(folder)


@dataclass(frozen=True)
class Queries:
    """A block of items with the weights of their terms; terms that no document holds are left out."""

    items: np.ndarray
    terms: np.ndarray     # distinct hashes, ascending
    weights: np.ndarray
    of: np.ndarray        # item and term of each entry, by item, and how often it occurs there
    term: np.ndarray
    times: np.ndarray
    n_docs: int
    n_terms: int

    def length_part(self, sizes: np.ndarray) -> np.ndarray:
        return 75 + (25 * sizes * self.n_docs) // self.n_terms

    def gain(self, tf: np.ndarray, part: np.ndarray) -> np.ndarray:
        return (1_000_000_000 * tf) // (1000 * tf + 12 * part)


def _weighted(items: np.ndarray, texts: pa.Array, index: DataFrame) -> Queries:
    words = terms_of(texts)
    terms, term = np.unique(words.hashes, return_inverse=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for held_terms, held in zip(batch.column("terms").to_pylist(), batch.column("held").to_pylist()):
                found = np.frombuffer(held_terms, np.uint64)
                if len(found) and len(terms):
                    at = np.minimum(np.searchsorted(found, terms), len(found) - 1)
                    total += np.where(found[at] == terms, np.frombuffer(held, np.int64)[at], 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

    held = np.zeros(len(terms), np.int64)
    counted = (index.filter("length(terms) > 0").select("terms", "held").mapInArrow(count, "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    held[counted["term"].to_numpy()] = counted["n"].to_numpy()
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) if df else 0 for df in held], np.int64)
    entries, times = np.unique(words.rows.astype(np.int64) * max(len(terms), 1) + term, return_counts=True)
    of, term = np.divmod(entries, max(len(terms), 1))
    known = weights[term] > 0
    return Queries(items, terms, weights, of[known], term[known], times[known].astype(np.int64), n_docs, n_terms)


def _bounds(queries: Queries, row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a group's documents, by size, and an upper bound of each item's score for each of them."""
    ids, sizes = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["sizes"], np.int64)
    signature = np.frombuffer(row["slices"], np.uint8).reshape(-1, -(-len(ids) // 8))
    most = queries.gain(np.array([*(least - 1 for least in OFTEN[1:]), 10**9]), queries.length_part(sizes[:1]))
    steps = np.diff(most, prepend=0)
    marked = np.zeros((len(queries.terms), len(ids)))
    for level, step in enumerate(steps):
        a, b, c = (signature[place] for place in _places(queries.terms, level, len(signature)))
        present = a & b & c
        some = np.flatnonzero(present.any(axis=1))
        marked[some] += step * np.unpackbits(present[some], axis=1)[:, :len(ids)]
    used = marked[queries.term].any(axis=1)
    out = np.zeros((len(queries.items), len(ids)))
    if used.any():
        of, term = queries.of[used], queries.term[used]
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        out[of[first]] = np.add.reduceat(marked[term] * (queries.weights[term] * queries.times[used])[:, None], first)
    return ids, np.ceil(out).astype(np.int64)


def _top(found: DataFrame, most: int) -> DataFrame:
    order = W.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def _best_rows(best: Best) -> pa.RecordBatch:
    rows, slots = np.nonzero(best.scores > 0)
    return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(best.ids[rows, slots]), pa.array(best.scores[rows, slots])], ["item", "doc_id", "score"])


def _scored(docs: DataFrame, queries: Queries, wanted: DataFrame, top: int) -> DataFrame:
    """The ``top`` exact scores of each item among the documents that ``wanted`` (``doc_id``, ``items``) pairs with it."""
    starts = np.searchsorted(queries.of, np.arange(len(queries.items) + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.items), top)
        for batch in batches:
            for part in slices(batch, "text"):
                words = terms_of(part.column("text"))
                ids = part.column("id").to_numpy()
                parts = queries.length_part(np.bincount(words.rows, minlength=len(ids)).astype(np.int64))
                at = np.minimum(np.searchsorted(queries.terms, words.hashes), len(queries.terms) - 1)
                known = queries.terms[at] == words.hashes
                pairs, tf = np.unique(words.rows[known].astype(np.int64) * len(queries.terms) + at[known], return_counts=True)
                rows, term = np.divmod(pairs, len(queries.terms))
                gains = queries.weights[term] * queries.gain(tf.astype(np.int64), parts[rows])
                ends = np.searchsorted(rows, np.arange(len(ids) + 1))
                scores = np.full((len(queries.items), len(ids)), NONE)
                adds = np.zeros(len(queries.terms), np.int64)
                for i, items in enumerate(part.column("items").to_pylist()):
                    mine = slice(ends[i], ends[i + 1])
                    adds[term[mine]] = gains[mine]
                    for item in items:
                        entries = slice(starts[item], starts[item + 1])
                        scores[item, i] = (adds[queries.term[entries]] * queries.times[entries]).sum()
                    adds[term[mine]] = 0
                order = np.argsort(ids, kind="stable")
                best.add(scores[:, order], ids[order])
        yield _best_rows(best)

    found = docs.join(wanted.withColumnRenamed("doc_id", "id"), "id").select("id", "text", "items")
    return _top(found.mapInArrow(score, "item long, doc_id long, score long"), top)


def search(docs: DataFrame, index: DataFrame, items: DataFrame, top: int = 20, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``index`` comes from :func:`index_documents` over the same ``docs``. An item's score for a
    document adds up, over its terms with repeats, the term's rarity times its frequency in the
    document, damped and set against the document's length. Only scores above 0 count; equal ones
    go by ascending id. NULL items and items without known terms have no rows. Items with equal ids
    are answered once, with one of their texts; documents with equal ids are ranked one by one.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).filter("item_id is not null")

    def answer(block: pa.Table) -> DataFrame:
        queries = _weighted(block["item_id"].to_numpy(), block["text"].combine_chunks(), index)
        spark = docs.sparkSession
        names = spark.createDataFrame(pa.table({"item": pa.array(np.arange(len(queries.items))), "item_id": pa.array(queries.items, pa.int64())}))
        if not len(queries.of):
            return names.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)

        def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(len(queries.items), FIRST * top)
            for batch in batches:
                for row in batch.to_pylist():
                    ids, bounds = _bounds(queries, row)
                    order = np.argsort(ids, kind="stable")
                    best.add(bounds[:, order], ids[order])
            yield _best_rows(best)

        signatures = index.select("ids", "sizes", "slices")
        first = _top(signatures.mapInArrow(highest, "item long, doc_id long, score long"), FIRST * top)
        first = first.groupBy("doc_id").agg(F.collect_list("item").alias("items"))
        known = _scored(docs, queries, F.broadcast(first), top).filter(F.col("rank") == top).toArrow()  # one row per item
        least = np.ones(len(queries.items), np.int64)
        least[known["item"].to_numpy()] = known["score"].to_numpy()

        def not_excluded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    ids, bounds = _bounds(queries, row)
                    fits = (bounds >= least[:, None]).T
                    some = np.flatnonzero(fits.any(axis=1))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array([np.flatnonzero(fits[i]) for i in some], pa.list_(pa.int64()))],
                                                     ["doc_id", "items"])

        rest = (signatures.mapInArrow(not_excluded, "doc_id long, items array<long>")
                .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")))
        return _scored(docs, queries, rest, top).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")

    return answers_by_block(items.dropDuplicates(["item_id"]), "item_id", ITEM_BLOCK, answer)
