"""Near-duplicate detection by an inverted join over MinHash signatures, completed through rare shingles.

Each distinct set of word shingles gets a signature of ``COORDINATES`` values; a coordinate
joins the minima of four hash functions, so texts that merely share a passage or common
phrases seldom agree in one, and long posting lists hold real groups of copies. Sets are posted
under their coordinate values. Nearly all linked sets agree in at least ``MATCHES`` coordinates and
so meet in one of the first ``COORDINATES - MATCHES + 1``; only that prefix is posted, the other
coordinates are counted when a pair has met. Short posting lists are compared pair by pair; the members
of a long one meet its hub. Very long ones that still hold several components are posted again under
their key and further coordinates, ``DEPTH`` times at most. Pairs above the match threshold are
confirmed on the full shingle sets, and confirmed links are joined into components.

Signatures can miss a link. So every set is also posted under its rarest shingles, as many as
it may lack in a linked set and one more: two linked sets always share one of them. Only sets of
different components are compared there. Pairs from short lists need as many common rare
shingles as the threshold implies before their full sets are confirmed. Long lists whose smallest component
is the same are compared together inside one task, which returns only the links that join components;
above ``BLOCK_MEMBERS`` or ``BLOCK_SHINGLES`` they are cut into blocks, and every two of them meet in a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from feedwright.llm.suffix_dedup import PACKED, _binary, _columns, _pack, _run_ends, _unpack, _wide
from feedwright.llm.textbytes import (
    LOWER_CODES, flat, mix, rows_of_bytes, slices, span_hashes, window_hashes, with_text_columns, word_spans)
from feedwright.operators.checkpoints import ensure_checkpoint_dir, release_unused
from feedwright.operators.components import components_of_pairs

COORDINATES, MINIMA, MATCHES = 24, 4, 2
# Posting lists up to this length are compared as rows of pairs; longer ones meet a hub, then inside a task.
SHORT_LIST = 24
# Members and shingles that one task compares at once.
BLOCK_MEMBERS, BLOCK_SHINGLES = 2000, 2_000_000
# A larger posting list is split by each of this many coordinates that follow its own, and this often.
SPLITS, DEPTH = 3, 5
# Shingles of sets whose rare shingles meet in one task.
RANGE_SHINGLES = 8_000_000
# Counters for the frequency of shingles, and how many of them are added up together. They decide which shingles
# are taken as rare, and so the length of lists, not the result.
LEVELS, LEVEL_GROUP = 2**24, 2**16
# Ids up to this number are sent to every task.
FEW_IDS = 1_000_000
_FACTORS = np.random.default_rng(3).integers(1, 2**63, COORDINATES * MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and 52-bit hash of every distinct shingle of each text, in order of row and hash.

    Words are runs of non-blank characters, A-Z in lower case. A text with fewer than
    ``width`` words has its whole sequence as its one shingle; without words it has none.
    """
    data, offsets = flat(column)
    starts, ends = word_spans(data, offsets)
    rows = rows_of_bytes(offsets)[starts]
    words = span_hashes(data, starts, ends, LOWER_CODES)
    hashes, first = window_hashes(words, rows, width)
    keys = [(rows[first].astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12))]
    counts = np.bincount(rows, minlength=len(column))
    for short in range(1, width):
        own = counts[rows] == short
        hashes, first = window_hashes(words[own], rows[own], short)
        keys.append((rows[own][first].astype(np.uint64) << np.uint64(52)) | (mix(hashes + np.uint64(short)) >> np.uint64(12)))
    found = np.sort(np.concatenate(keys))
    found = found[np.append(True, found[1:] != found[:-1])] if len(found) else found
    return (found >> np.uint64(52)).astype(np.int64), found & np.uint64(2**52 - 1)


def _frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """How frequent shingles are in all documents, in 256 levels, by the last bits of their hashes.

    Every level stands for about as many shingles of the texts. A task counts a shingle once for each slice of texts."""
    def count(batches):
        counts = np.zeros(LEVELS, np.uint8)
        for batch in batches:
            for part in slices(batch, "text"):
                at = (shingle_sets(part.column("text"), width)[1] % np.uint64(LEVELS)).astype(np.int64)
                counts[at] += counts[at] < 255
        held = np.flatnonzero(counts)
        ends = _run_ends(held // LEVEL_GROUP)
        if len(held):
            yield pa.RecordBatch.from_arrays([pa.array(held[ends - 1] // LEVEL_GROUP), _binary(ends, (held % LEVEL_GROUP).astype(np.uint16)),
                                              _binary(ends, counts[held])], ["part", "at", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(LEVEL_GROUP, np.int64)
        for at, counts in zip(table.column("at"), table.column("counts")):
            total[np.frombuffer(at.as_buffer(), np.uint16)] += np.frombuffer(counts.as_buffer(), np.uint8)
        return pa.table({"part": table.column("part")[:1], "total": [np.minimum(total, 2**16 - 1).astype(np.uint16).tobytes()]})

    found = (docs.select("text").mapInArrow(count, "part long, at binary, counts binary")
             .groupBy("part").applyInArrow(add, "part long, total binary").toArrow())
    totals = np.zeros((LEVELS // LEVEL_GROUP, LEVEL_GROUP), np.uint16)
    for part, total in zip(found.column("part").to_pylist(), found.column("total")):
        totals[part] = np.frombuffer(total.as_buffer(), np.uint16)
    held = sum(np.bincount(part, minlength=2**16) for part in totals) * np.arange(2**16)
    return (255 * (np.cumsum(held) - held) / max(held.sum(), 1)).astype(np.uint8)[totals.ravel()]


def _least_common(size, percent: int):
    """Shingles that a set of ``size`` has in common with any linked set, at least."""
    return -(-size * percent // 100)


def _rare_shingles(rows: np.ndarray, values: np.ndarray, size: np.ndarray, levels: np.ndarray, percent: int) -> list[bytes]:
    """The rarest shingles of each set, 40 bits each; linked sets have at least one in common."""
    level = levels[(values % np.uint64(LEVELS)).astype(np.int64)].astype(np.uint64)
    ranked = np.sort(rows.astype(np.uint64) << np.uint64(52) | level << np.uint64(44) | values >> np.uint64(8))
    most = np.where(size > 0, size - _least_common(size, percent) + 1, 0)
    ends, first = np.cumsum(most), np.cumsum(size) - size
    chosen = np.arange(most.sum()) + np.repeat(first - ends + most, most)
    packed = _columns(ranked[chosen] >> np.uint64(4), 5)
    return [packed[i:j].tobytes() for i, j in zip(ends - most, ends)]


def _sketch(column: pa.Array, width: int, levels: np.ndarray, percent: int) -> list:
    """Set size, two sums that identify the set, the signature and the rarest shingles of each text."""
    rows, values = shingle_sets(column, width)
    n = len(column)
    size = np.bincount(rows, minlength=n).astype(np.int64)
    some = np.flatnonzero(size)
    signature = np.zeros((n, COORDINATES), np.uint64)
    identity = np.zeros((2, n), np.uint64)
    if len(some):
        at = np.cumsum(size[some]) - size[some]
        spread = mix(values + np.uint64(1))
        identity[0, some] = np.add.reduceat(spread, at)
        identity[1, some] = np.add.reduceat(mix(spread), at)
        for i in range(COORDINATES):
            joined = np.full(len(some), i + 1, np.uint64)
            for factor in _FACTORS[i * MINIMA:(i + 1) * MINIMA]:
                joined = mix(joined + np.minimum.reduceat((spread * factor) >> np.uint64(32), at))
            signature[some, i] = joined
    return [size, *identity.view(np.int64), [list(s) if k else [] for s, k in zip(signature.view(np.int64), size)],
            _rare_shingles(rows, values, size, levels, percent)]


def _candidates(posted: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of different components: all pairs of short posting lists, and
    the members of long ones with their hub, the smallest member."""
    lists = (posted.groupBy("key").agg(F.count("*").alias("members"), F.min("comp").alias("lo"), F.max("comp").alias("hi"),
                                       F.min(F.struct("id", "comp")).alias("hub"))
             .filter((F.col("members") > 1) & (F.col("lo") != F.col("hi"))))
    met = posted.join(lists, "key")
    far = (met.filter(~F.col("members").between(3, SHORT_LIST) & (F.col("hub.comp") != F.col("comp")))
           .select("id", F.col("hub.id").alias("other")))
    few = met.filter(F.col("members").between(3, SHORT_LIST)).select("key", "id", "comp")
    near = (few.join(few.select("key", F.col("id").alias("other"), F.col("comp").alias("c")), "key")
            .filter((F.col("id") < F.col("other")) & (F.col("comp") != F.col("c"))).select("id", "other"))
    return far.unionByName(near).select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _labelled(sets: DataFrame, components: DataFrame) -> DataFrame:
    """``sets`` with each one's present component, ``comp``."""
    return sets.drop("comp").join(components, "id", "left").withColumn("comp", F.coalesce("component", "id")).drop("component")


def _split_lists(large: DataFrame, signatures: DataFrame) -> DataFrame:
    """Members of large lists, posted under the key and one coordinate more."""
    further = F.explode(F.array(*(F.struct((F.col("at") + i).alias("at"), F.get("signature", (F.col("at") + i) % COORDINATES).alias("value"))
                                  for i in range(1, SPLITS + 1))))
    return (large.join(signatures.select("id", "signature"), "id").select("id", "n", "comp", "key", further.alias("f"))
            .select("id", "n", "comp", "f.at", F.xxhash64("key", "f.value").alias("key")))


def _shared_rare(sets: DataFrame, ranges: int) -> DataFrame:
    """``id`` and ``key`` of the rare shingles that several of the ``sets`` hold."""
    def send(batches):
        for batch in batches:
            data, offsets = flat(batch.column("rare"))
            keys = _wide(data.reshape(-1, 5))
            ids = np.repeat(batch.column("id").to_numpy(), np.diff(offsets) // 5)
            yield _pack(keys % np.uint64(ranges), ids, _columns(keys, 5), True)

    def meet(table: pa.Table) -> pa.Table:
        ids, keys = _unpack(table, 5)
        keys = _wide(keys)
        order = np.argsort(keys, kind="stable")
        size = np.diff(_run_ends(keys[order]), prepend=0)
        shared = order[np.repeat(size > 1, size)]
        return pa.table({"id": ids[shared], "key": keys[shared].view(np.int64)})

    return sets.select("id", "rare").mapInArrow(send, PACKED).groupBy("bucket").applyInArrow(meet, "id long, key long")


def _open_lists(posted: DataFrame) -> DataFrame:
    """Members of lists with several components, with each list's number of ``members``, smallest component ``lo`` and the ``blocks`` it needs."""
    lists = (posted.groupBy("key").agg(F.count("*").alias("members"), F.sum("n").alias("shingles"),
                                       F.min("comp").alias("lo"), F.max("comp").alias("hi"))
             .filter(F.col("lo") != F.col("hi"))
             .select("key", "members", "lo", F.ceil(F.greatest(F.col("members") / BLOCK_MEMBERS, F.col("shingles") / BLOCK_SHINGLES)).alias("blocks")))
    return posted.join(lists, "key")


def _close_pairs(posted: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` of different components with enough common rare shingles to be linked.

    Beyond its rare ones, a set has one shingle less than any linked set shares with it."""
    other = posted.select("key", F.col("id").alias("b"), F.col("n").alias("m"), F.col("comp").alias("c"))
    rest = F.ceil(F.greatest("n", "m") * percent / 100) - 1
    return (posted.withColumnRenamed("id", "a").join(other, "key").filter((F.col("a") < F.col("b")) & (F.col("comp") != F.col("c")))
            .filter(100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
            .groupBy("a", "b", "n", "m").agg(F.count("*").alias("common"))
            .filter((F.col("common") + rest) * (100 + percent) >= percent * (F.col("n") + F.col("m"))).select("a", "b"))


def _full_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id`` and ``set`` (40 bits of each shingle's hash) of the documents in ``ids``."""
    def sets(column: pa.Array) -> list:
        rows, values = shingle_sets(column, width)
        packed = values.view(np.uint8).reshape(-1, 8)[:, :5]
        ends = np.searchsorted(rows, np.arange(len(column) + 1))
        return [[packed[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:])]]

    if ids.count() <= FEW_IDS:  # then the texts of all other documents need not be shuffled
        ids = F.broadcast(ids)
    return with_text_columns(docs.join(ids, "id"), "text", [StructField("set", BinaryType())], sets).select("id", "set")


def _values(packed: pa.Scalar) -> np.ndarray:
    items = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, 5)
    out = np.zeros((len(items), 8), np.uint8)
    out[:, :5] = items
    return out.view(np.uint64)[:, 0]


def _confirm(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have 100 * intersection >= percent * union."""
    def compare(batches):
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                both = np.sort(np.concatenate([_values(x), _values(y)]))
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (pairs.join(full.select(F.col("id").alias("a"), F.col("set").alias("x")), "a")
            .join(full.select(F.col("id").alias("b"), F.col("set").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def _joining_links(sets: list[np.ndarray], comps: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Places of linked sets, one pair for each two components that get joined."""
    comps, found = comps.copy(), []
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, values = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(distinct), np.uint8)
    names, counts = np.unique(comps, return_counts=True)
    # Two components differ, so one of them at least is not the largest: that one's members look for the others.
    for i in np.flatnonzero(comps != names[counts.argmax()]):
        own = values[starts[i]:starts[i] + sizes[i]]
        held[own] = 1
        common = np.add.reduceat(held[values], starts, dtype=np.int64)
        held[own] = 0
        linked = np.flatnonzero((100 * common >= percent * (sizes + sizes[i] - common)) & (comps != comps[i]))
        for j in linked[np.unique(comps[linked], return_index=True)[1]]:
            found.append((i, j))
        comps[np.isin(comps, comps[linked])] = comps[i]
    return found


def _links_in_lists(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the components within each list; a list of several blocks has a task for every two."""
    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        found = _joining_links([_values(s) for s in table.column("set")], table.column("comp").to_numpy(), percent)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    own = F.pmod(F.xxhash64("id"), "blocks")
    others = F.when(F.col("blocks") == 1, F.array(own)).otherwise(F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), own))
    return (members.select("id", "comp", "key", own.alias("own"), F.explode(others).alias("other"))
            .select("id", "comp", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
            .join(full, "id").groupBy("task").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``width``-word shingles overlap by at least
    ``percent`` of their union; a component's id is its smallest document, which stays.
    A text without words, or NULL, is linked with nothing. Ids must be distinct.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    fields = [StructField("n", LongType()), StructField("s1", LongType()), StructField("s2", LongType()),
              StructField("signature", ArrayType(LongType())), StructField("rare", BinaryType())]
    levels = _frequency_levels(docs, width)
    sketches = with_text_columns(docs, "text", fields, lambda c: _sketch(c, width, levels, percent)).drop("text").checkpoint()
    # Texts with equal sets are one class; its smallest id stands for it.
    classes = (sketches.filter("n > 0").groupBy("n", "s1", "s2").agg(F.min(F.struct("id", "signature")).alias("r"))
               .select("n", "s1", "s2", "r.id", "r.signature").checkpoint())
    signatures = classes.select("id", "n", "signature")
    posted = classes.select("id", "n", F.posexplode(F.slice("signature", 1, COORDINATES - MATCHES + 1)).alias("at", "key"),
                            F.col("id").alias("comp"))
    links = spark.createDataFrame([], "a long, b long")
    for depth in range(DEPTH + 1):
        pairs = _candidates(posted)
        close = (pairs.join(signatures.select(F.col("id").alias("a"), F.col("n").alias("m"), F.col("signature").alias("x")), "a")
                 .join(signatures.select(F.col("id").alias("b"), "n", F.col("signature").alias("y")), "b")
                 .filter(100 * F.least("m", "n") >= percent * F.greatest("m", "n"))  # sets of too different sizes
                 .filter(F.size(F.array_intersect("x", "y")) >= MATCHES).select("a", "b").checkpoint())
        del pairs
        release_unused(spark)
        met = close.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
        links = links.unionByName(_confirm(close, _full_sets(docs, met, width).checkpoint(), percent).checkpoint())
        components = components_of_pairs(links, "a", "b").withColumnRenamed("node", "id")
        if depth == DEPTH:
            break
        large = _open_lists(_labelled(posted, components)).filter("blocks > 1").checkpoint()
        if large.isEmpty():
            break
        posted = _split_lists(large, signatures).checkpoint()
        del close, met, large
        release_unused(spark)
    del posted, close, met
    release_unused(spark)

    ranges = int((classes.agg(F.sum("n")).first()[0] or 0) // RANGE_SHINGLES) + 1
    rare = _shared_rare(sketches.join(classes.select("id"), "id", "left_semi"), ranges)
    posted = _labelled(rare.join(classes.select("id", "n"), "id"), components).checkpoint()
    open_ = _open_lists(posted).checkpoint()
    few = open_.filter(F.col("members") <= SHORT_LIST)
    # Lists of one group of copies have much the same members, so each of these is sent once.
    many = _open_lists(open_.filter(F.col("members") > SHORT_LIST).select("id", "n", "comp", F.col("lo").alias("key")).distinct()).checkpoint()
    pairs = _close_pairs(few.select("key", "id", "n", "comp"), percent).checkpoint()
    met = pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(many.select("id")).distinct().checkpoint()
    del rare, posted, open_, few
    release_unused(spark)
    full = _full_sets(docs, met, width).checkpoint()
    missed = _confirm(pairs, full, percent).unionByName(_links_in_lists(many, full, percent)).checkpoint()
    if not missed.isEmpty():
        components = components_of_pairs(links.unionByName(missed), "a", "b").withColumnRenamed("node", "id")
    classes = classes.join(components, "id", "left").withColumn("id", F.coalesce("component", "id"))
    members = sketches.join(classes.select("n", "s1", "s2", F.col("id").alias("c")), ["n", "s1", "s2"], "left")
    return members.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                          F.coalesce("c", "id").alias("component_id"), (F.coalesce("c", "id") == F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """The documents that stay, one of each component, with all their columns."""
    gone = (near_duplicates(docs, width, percent, doc_id, text).filter(~F.col("kept"))
            .select(F.col("doc_id").alias(doc_id)))
    return docs.join(gone, doc_id, "left_anti")
