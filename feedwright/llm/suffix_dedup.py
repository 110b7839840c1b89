"""Removal of long passages that an earlier document already holds, byte by byte.

A passage is any string of ``length`` bytes. Documents are handled in shards (slices of a
partition), and three steps find which of a document's passages also start in a smaller
document:

1. Screen. Every passage is represented by the smallest hash among its ``GRAM``-byte strings,
   its anchor. Neighbouring passages with one anchor form a run. Only runs whose anchor occurs
   in several documents can hold a common passage; runs that are equal as a whole are settled
   here.
2. Suffix arrays. The remaining runs of a shard are sorted by Larsson-Sadakane refinement, and
   Kasai's common prefixes tell equal passages. Each distinct passage leaves the shard once,
   with its smallest document.
3. Merge. For each range, the passages of all shards are merged by binary search, which gives
   each one its smallest document in the corpus. Passages are dealt by their anchor, so that
   neighbours stay together; those of frequent anchors are dealt by their own hash.

What the steps exchange is packed per shard and range, and reduced within the shard first, so
a passage that most documents share costs one entry per shard. Replies are packed per range too, and
then become one row per document. Anchors that a sample of the
documents finds frequent skip the grouping by anchor and go straight to the second step; this
decides only the way, not the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.textbytes import BASE, CODES, flat, mix, rows_of_bytes, slices, span_hashes
from feedwright.operators.checkpoints import ensure_checkpoint_dir

GRAM = 24
# Text bytes whose anchors meet in one task.
RANGE_BYTES = 24_000_000
# Text bytes whose open passages meet in one task; they are far fewer.
MERGE_BYTES = 30_000_000
# Passages per span of a suffix array; longer runs are cut.
SPAN = 63
SAMPLED, FREQUENT = 5_000, 0.004
PACKED = "bucket long, asked boolean, docs array<long>, counts array<int>, data binary"
PASSAGES = PACKED + ", steps binary"
_STEPS = {1: 0xD6E8FEB86659FD93, 2: 0xA0761D6478BD642F, 4: 0xE7037ED1A0B428DB}


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last passage start, anchor and row of every run of passages with one anchor."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.int32))
    grams = CODES[data]
    for step, factor in _STEPS.items():
        grams = grams[:-step] * np.uint64(factor) + grams[step:]
    grams = mix(grams)  # of eight bytes, three of which make a string of GRAM
    grams = (grams[:-16] * np.uint64(BASE) + grams[8:-8]) * np.uint64(BASE) + grams[16:]
    least, step, width = mix(grams), 1, length - GRAM + 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[:step - width], least[width - step:])
    rows = rows_of_bytes(offsets)
    inside = np.append(rows[:len(least)] == rows[length - 1:], False)
    change = np.ones(len(least) + 1, dtype=bool)
    change[1:-1] = (least[1:] != least[:-1]) | ~inside[:-2]
    first = np.flatnonzero(change & inside)
    last = np.flatnonzero(inside[:-1] & (change[1:] | ~inside[1:]))
    return first, last, least[first], rows[first]


def _binary(ends: np.ndarray, items: np.ndarray) -> pa.Array:
    """Binary values that are consecutive runs of ``items``, up to each of ``ends``."""
    offsets = np.append(0, ends * items.itemsize * (items.shape[1] if items.ndim > 1 else 1)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(items))])


def _run_ends(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(keys[1:] != keys[:-1], True)) + 1 if len(keys) else np.zeros(0, np.int64)


def _pack(buckets: np.ndarray, ids: np.ndarray, items: np.ndarray, asked: bool) -> pa.RecordBatch:
    """One row per bucket: its documents, how many items each has, and the items."""
    order = np.argsort(buckets.astype(np.uint16) if len(buckets) and buckets.max() < 65_536 else buckets, kind="stable")
    buckets, ids, items = buckets[order], ids[order], items[order]
    ends = _run_ends(buckets)
    pairs = np.flatnonzero(np.append((buckets[1:] != buckets[:-1]) | (ids[1:] != ids[:-1]), True)) + 1 if len(ids) else ends
    offsets = pa.array(np.append(0, np.searchsorted(pairs, ends, "right")).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (ids[pairs - 1].astype(np.int64), np.diff(pairs, prepend=0).astype(np.int32))]
    return pa.RecordBatch.from_arrays([pa.array(buckets[ends - 1].astype(np.int64)), pa.array(np.full(len(ends), asked)), *lists, _binary(ends, items)],
                                      ["bucket", "asked", "docs", "counts", "data"])


def _pack_passages(buckets: np.ndarray, ids: np.ndarray, hashes: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Packed hashes of passages, and the step from each start to the next: mostly one, which compresses to almost nothing."""
    packed = _pack(buckets, ids, _columns(hashes, 7), True)
    order = np.argsort(buckets, kind="stable")
    ends = _run_ends(buckets[order])
    steps = np.diff(start[order], prepend=0)
    steps[ends[:-1]] = start[order][ends[:-1]]
    return packed.append_column("steps", _binary(ends, steps.astype(np.int32)))


def _starts(column: pa.ChunkedArray) -> np.ndarray:
    """The starts of all passages in packed rows."""
    data, offsets = flat(pa.concat_arrays(column.chunks)) if column.num_chunks else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
    reached = np.append(0, np.cumsum(np.frombuffer(data.tobytes(), np.int32), dtype=np.int64))
    return reached[1:] - np.repeat(reached[offsets[:-1] // 4], np.diff(offsets) // 4)


def _unpack(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and bytes of every item in packed rows."""
    ids = pc.list_flatten(table.column("docs")).to_numpy()
    counts = pc.list_flatten(table.column("counts")).to_numpy()
    data = b"".join(chunk[1] for chunk in ((0, flat(c)[0].tobytes()) for c in table.column("data").chunks))
    return np.repeat(ids, counts), np.frombuffer(data, np.uint8).reshape(-1, width)


def _run_keys(data: np.ndarray, first: np.ndarray, last: np.ndarray, anchors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """What stands for a run within its range: 32 bits of its anchor and 40 of its whole string."""
    return anchors & np.uint64(2**32 - 1), span_hashes(data, first, last + length) >> np.uint64(24)


def _key(anchor: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return mix(anchor * np.uint64(BASE) + whole)


def _first_of_equals(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest document among the entries with each entry's key, found by binary search in the sorted keys."""
    order = np.argsort(keys, kind="stable")
    ends = _run_ends(keys[order])
    if not len(ends):
        return ids
    least = np.minimum.reduceat(ids[order], np.append(0, ends[:-1]))
    return least[np.searchsorted(keys[order][ends - 1], keys)]


def _columns(values: np.ndarray, size: int) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)[:, :size]


def _wide(items: np.ndarray) -> np.ndarray:
    out = np.zeros((len(items), 8), np.uint8)
    out[:, :items.shape[1]] = items
    return out.view(np.uint64)[:, 0]


def suffix_order(text: np.ndarray, spans: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of many spans in sorted order, and each position's place in it.

    ``spans`` holds the end of each byte's span; a suffix ends with its span, and no span
    is longer than ``depth``. Equal suffixes stay in order of position. Larsson-
    Sadakane refinement: suffixes sorted by h bytes are sorted by 2h through the ranks h
    further on, and only groups that are still unsorted take part. Positions have 32 bits:
    a shard is far below 2 GB.
    """
    n = len(text)
    at, keys = np.arange(n, dtype=np.int32), np.zeros(n, np.uint64)
    for i in range(7):  # seven bytes, each plus one, so that an end sorts before any byte
        byte = np.zeros(n, np.uint64)
        byte[:n - i] = text[i:].astype(np.uint64) + np.uint64(1)
        byte[at + i >= spans] = 0
        keys *= np.uint64(257)
        keys += byte
        del byte
    order = np.argsort(keys, kind="stable").astype(np.int32)
    keys = keys[order]
    starts = np.append(True, keys[1:] != keys[:-1]) if n else np.zeros(0, bool)
    del keys
    rank = np.zeros(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(starts, at, 0)) + 1
    height = 7
    while height < depth:
        ends = np.append(starts[1:], True)
        open_ = np.flatnonzero(~(starts & ends))
        if not len(open_):
            break
        suffix = order[open_]
        further = suffix + height
        second = np.where(further < spans[suffix], rank[np.minimum(further, n - 1)], 0)
        pair = rank[suffix].astype(np.int64) << 32 | second
        by = np.argsort(pair, kind="stable")
        order[open_], pair = suffix[by], pair[by]
        new = np.append(True, pair[1:] != pair[:-1])
        starts[open_] = new
        rank[order[open_]] = np.maximum.accumulate(np.where(new, open_, 0)) + 1
        height *= 2
    place = np.empty(n, np.int32)
    place[order] = at
    return order, place


def common_prefixes(text: np.ndarray, first: np.ndarray, spans: np.ndarray, order: np.ndarray, place: np.ndarray, most: int) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one sorted before it, ``most`` at most.

    Kasai's rule, walked through all spans side by side: the next suffix of a span shares
    at least one byte less than the one before.
    """
    n, out = len(text), np.zeros(len(text), np.int32)
    lane, height = first.copy(), np.zeros(len(first), np.int64)
    ends = spans[first] if len(first) else first
    while len(lane):
        before = order[np.maximum(place[lane] - 1, 0)]
        height = np.where(place[lane] > 0, np.maximum(height - 1, 0), 0)
        growing = np.flatnonzero(place[lane] > 0)
        while len(growing):
            a, b = lane[growing] + height[growing], before[growing] + height[growing]
            same = (a < ends[growing]) & (b < spans[before[growing]]) & (height[growing] < most)
            same &= text[np.minimum(a, n - 1)] == text[np.minimum(b, n - 1)]
            growing = growing[same]
            height[growing] += 1
        out[place[lane]] = height
        lane = lane + 1
        going = lane < ends
        lane, height, ends = lane[going], height[going], ends[going]
    return out


def equal_passages(data: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and class of every passage in runs ``first`` to ``last``; equal passages have one class."""
    parts = (last - first) // SPAN + 1
    run = np.repeat(np.arange(len(first)), parts)
    first = first[run] + SPAN * (np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts))
    last = np.minimum(first + SPAN - 1, last[run])
    size = last - first + length
    begin = np.cumsum(size) - size
    source = np.arange(size.sum(), dtype=np.int32) + np.repeat((first - begin).astype(np.int32), size)
    text, spans = data[source], np.repeat((begin + size).astype(np.int32), size)
    order, place = suffix_order(text, spans, int(size.max()))
    shared = common_prefixes(text, begin, spans, order, place, length)
    classes = np.cumsum(shared < length)
    passage = np.flatnonzero(np.arange(len(text), dtype=np.int32) + length <= spans)
    return source[passage].astype(np.int64), classes[place[passage]]


def _merged(ids: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges joined where they touch, as (document, start and end)."""
    order = np.lexsort((first, ids))
    ids, first, end = ids[order], first[order], end[order]
    if not len(ids):
        return ids, np.zeros((0, 2), np.int64)
    row = np.cumsum(np.append(0, ids[1:] != ids[:-1]))
    reach = np.maximum.accumulate(end + row * np.int64(2**40)) - row * np.int64(2**40)
    new = np.append(True, (ids[1:] != ids[:-1]) | (first[1:] > reach[:-1]))
    at = np.flatnonzero(new)
    return ids[at], np.stack([first[at], reach[np.append(at[1:], len(ids)) - 1]], axis=1)


def _items(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Value and row of the 64-bit items in a column of binaries."""
    data, offsets = flat(column)
    return np.frombuffer(data.tobytes(), np.uint64), np.repeat(np.arange(len(column)), np.diff(offsets) // 8)


def _by_document(ids: np.ndarray, items: np.ndarray, documents: np.ndarray) -> pa.Array:
    """All items of each of the sorted ``documents``, one binary value each."""
    order = np.argsort(ids, kind="stable")
    return _binary(np.searchsorted(ids[order], documents, "right"), items[order])


def _of_rows(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return mix(keys + rows.astype(np.uint64) * np.uint64(BASE))


def remove_repeated_passages(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text",
                             with_text: bool = False) -> DataFrame:
    """Each document without the bytes of passages that also start in a document with a smaller id.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256``; with ``with_text`` also ``kept`` (the remaining bytes) and ``spans``
    (start and end of each run). Passages are judged on the input and never cross
    documents. A NULL text is empty; ids must be distinct and not NULL. ``length`` is at
    least ``GRAM`` + 1.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    total, count = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    ranges, merges = int((total or 0) // RANGE_BYTES) + 1, int((total or 0) // MERGE_BYTES) + 1

    def anchors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, _, found, rows = anchor_runs(*flat(part.column("text")), length)
                each = np.unique(np.stack([rows.astype(np.uint64), found]), axis=1)[1]
                yield pa.RecordBatch.from_arrays([pa.array(each.view(np.int64))], ["anchor"])

    least = max(3, int(FREQUENT * min(SAMPLED, count)))
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1e6 * min(1, SAMPLED / max(count, 1)))
    # At most 1 / FREQUENT times the anchors of an average document.
    frequent = np.sort(np.array([r[0] for r in docs.filter(share).mapInArrow(anchors_of, "anchor long").groupBy("anchor").count()
                                 .filter(F.col("count") >= least).select("anchor").collect()], np.int64).view(np.uint64))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Screen, sending side: each distinct run of a shard once, for its smallest document."""
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = flat(part.column("text"))
                first, last, anchors, rows = anchor_runs(data, offsets, length)
                some = ~np.isin(anchors, frequent)
                first, last, anchors, ids = first[some], last[some], anchors[some], part.column("id").to_numpy()[rows[some]]
                anchor, whole = _run_keys(data, first, last, anchors, length)
                keys = _key(anchor, whole)
                again = ids > _first_of_equals(keys, ids)
                yield _pack(((anchors >> np.uint64(40)) % np.uint64(ranges))[~again], ids[~again],
                            np.concatenate([_columns(anchor[~again], 4), _columns(whole[~again], 5)], axis=1), True)
                yield _pack(mix(ids[again].astype(np.uint64)) % np.uint64(ranges), ids[again], _columns(keys[again], 8), False)

    def settle(table: pa.Table) -> pa.Table:
        """Screen, receiving side: runs that an earlier document holds whole, and runs whose anchor has several strings."""
        ids, keys = _unpack(table.filter(pc.invert(table.column("asked"))), 8)
        held = [(ids, _wide(keys), np.zeros(len(ids), bool))]
        ids, items = _unpack(table.filter(table.column("asked")), 9)
        anchor, whole = _wide(items[:, :4]), _wide(items[:, 4:])
        order = np.argsort(anchor, kind="stable")
        ids, anchor, whole = ids[order], anchor[order], whole[order]
        ends = _run_ends(anchor)
        if len(ends):
            size, begin = np.diff(ends, prepend=0), np.append(0, ends[:-1])
            spread = lambda v: (np.minimum.reduceat(v, begin) != np.maximum.reduceat(v, begin)).repeat(size)
            shared, differ = spread(ids), spread(whole)
            ids, keys, differ = ids[shared], _key(anchor, whole)[shared], differ[shared]
            again = ids > _first_of_equals(keys, ids)
            held.append((ids[again | differ], keys[again | differ], ~again[again | differ]))
        ids, keys, open_ = (np.concatenate(v) for v in zip(*held))
        return pa.Table.from_batches([_pack(mix(ids[some].astype(np.uint64)) % np.uint64(ranges), ids[some], _columns(keys[some], 8), asked)
                                      for some, asked in ((~open_, False), (open_, True))])

    def replies_of(table: pa.Table) -> pa.Table:
        """One row per document, with its held and its open runs from all ranges."""
        held, open_ = _unpack(table.filter(pc.invert(table.column("asked"))), 8), _unpack(table.filter(table.column("asked")), 8)
        documents = np.unique(np.append(held[0], open_[0]))
        return pa.table({"id": documents, "held": _by_document(*held, documents), "open": _by_document(*open_, documents)})

    def sort_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Suffix arrays of the open runs of each shard."""
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = flat(part.column("text"))
                all_ids = part.column("id").to_numpy()
                first, last, anchors, rows = anchor_runs(data, offsets, length)
                keys = _of_rows(_key(*_run_keys(data, first, last, anchors, length)), rows)
                find = lambda name: np.isin(keys, _of_rows(*_items(part.column(name))))
                gone, open_ = find("held"), find("open") | np.isin(anchors, frequent)
                open_ &= ~gone
                ranges_of = [(rows[gone], first[gone], last[gone] + length)]
                if open_.any():
                    start, classes = equal_passages(data, first[open_], last[open_], length)
                    row = np.searchsorted(offsets, start, "right") - 1
                    again = all_ids[row] > _first_of_equals(classes, all_ids[row])
                    ranges_of.append((row[again], start[again], start[again] + length))
                    row, start = row[~again], start[~again]
                    hashes = span_hashes(data, start, start + length)
                    anchor = anchors[open_][np.searchsorted(first[open_], start, "right") - 1]
                    dealt = np.where(np.isin(anchor, frequent), hashes, mix(anchor)) % np.uint64(merges)
                    yield _pack_passages(dealt, all_ids[row], hashes >> np.uint64(8), start - offsets[row])
                row, first, end = (np.concatenate(v) for v in zip(*ranges_of))
                ids, spans = _merged(all_ids[row], first - offsets[row], end - offsets[row])
                packed = _pack(mix(ids.astype(np.uint64)) % np.uint64(merges), ids, spans, False)
                yield packed.append_column("steps", pa.nulls(len(packed), pa.binary()))

    def merge(table: pa.Table) -> pa.Table:
        """Passages of one range from all shards: what an earlier document holds is removed."""
        asked = table.filter(table.column("asked"))
        ids, hashes = _unpack(asked, 7)
        again = ids > _first_of_equals(_wide(hashes), ids)
        ids, start = ids[again], _starts(asked.column("steps"))[again]
        local, spans = _unpack(table.filter(pc.invert(table.column("asked"))), 16)
        spans = np.ascontiguousarray(spans).view(np.int64)
        ids, spans = _merged(np.append(ids, local), np.append(start, spans[:, 0]), np.append(start + length, spans[:, 1]))
        return pa.Table.from_batches([_pack(mix(ids.astype(np.uint64)) % np.uint64(merges), ids, spans, False)])

    def spans_of(table: pa.Table) -> pa.Table:
        """One row per document, with its removed byte ranges from all ranges."""
        ids, spans = _unpack(table, 16)
        spans = np.ascontiguousarray(spans).view(np.int64)
        ids, spans = _merged(ids, spans[:, 0], spans[:, 1])
        documents = np.unique(ids)
        return pa.table({"id": documents, "spans": _by_document(ids, spans, documents)})

    fields = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                for key, value, found in zip(part.column("id").to_pylist(), part.column("text"), part.column("spans").to_pylist()):
                    value = (value.as_py() or "").encode()
                    spans = np.frombuffer(found or b"", np.int64).reshape(-1, 2).tolist()
                    edges = [0, *(x for span in spans for x in span), len(value)]
                    kept = b"".join(value[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    out.append((key, len(value), len(value) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept, spans))
                types = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.list_(pa.list_(pa.int64()))]
                arrays = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "spans"]
                yield pa.RecordBatch.from_arrays(arrays[:None if with_text else 5], names[:None if with_text else 5])

    replies = (docs.mapInArrow(ask, PACKED).groupBy("bucket").applyInArrow(settle, PACKED)
               .groupBy("bucket").applyInArrow(replies_of, "id long, held binary, open binary"))
    removed = (docs.join(replies, "id", "left").mapInArrow(sort_passages, PASSAGES).groupBy("bucket").applyInArrow(merge, PACKED)
               .groupBy("bucket").applyInArrow(spans_of, "id long, spans binary"))
    return docs.join(removed, "id", "left").mapInArrow(cut, fields + (", kept binary, spans array<array<long>>" if with_text else ""))
