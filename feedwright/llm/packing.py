"""Packing tokenised documents into training sequences by cutting-stock column generation.

Documents are cut into full sequences and a rest. The rests' lengths, in steps of ``UNIT``
tokens, form a histogram of fixed size whatever the corpus. A linear program over packing
patterns covers it with the fewest sequences; a knapsack dynamic program prices new patterns
until none helps. The rounded patterns are then dealt to the ranked documents of each length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedwright.llm.textbytes import slices
from feedwright.operators.checkpoints import ensure_checkpoint_dir

UNIT = 8
END_ID = 1
# Tokenised text fragments that a task remembers, since most words occur again.
REMEMBERED = 400_000
RANK_SLOTS = 1024


def _fragments(text: str) -> list[str]:
    """Cut ``text`` where no token of the byte-level vocabulary can cross: before white space that follows a word."""
    import re
    if "\0" not in text and not re.search(r"\s\s", text):
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
    return re.split(r"(?<=\S)(?=\s)", text)


class Encoder:
    """Token ids of whole texts as little-endian 32-bit integers, remembering fragments."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        # Bytes of text that each token stands for; the byte-level vocabulary spells a byte as one character.
        spelled = {i: len(token) for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        spelled |= {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.sizes = np.zeros(max(spelled, default=0) + 1, np.int64)
        self.sizes[list(spelled)] = list(spelled.values())

    def _encode_joined(self, parts: list[str]) -> bool:
        """Learn ``parts`` from one text that joins them; False if a token crosses from one to the next."""
        joined = "".join(parts)
        ends = np.cumsum([len(p) for p in parts] if joined.isascii() else [len(p.encode()) for p in parts])
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        reached = np.append(0, np.cumsum(self.sizes[ids]))
        stops = np.searchsorted(reached, ends)
        if reached[-1] != ends[-1] or (reached[stops] != ends).any():
            return False
        data, stops = ids.tobytes(), (4 * stops).tolist()
        self.known.update(zip(parts, map(data.__getitem__, map(slice, [0, *stops], stops))))
        return True

    def _learn(self, new: set[str]) -> None:
        # Words after a space can follow each other in one text, which takes far less time than a text for each.
        words = [p for p in new if p[:1] == " " and not p[-1].isspace()]
        alone = list(new.difference(words))
        for i in range(0, len(words), 10_000):
            some = words[i:i + 10_000]
            if not self._encode_joined(some):
                alone += some
        for i in range(0, len(alone), 10_000):
            some = alone[i:i + 10_000]
            for part, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[part] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text; the new fragments of all ``texts`` are encoded together."""
        parts = [_fragments(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(set().union(*parts).difference(self.known))
        for own in parts:
            yield b"".join(map(self.known.__getitem__, own))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks that a worker process runs, so that later ones know the words of earlier ones."""
    return Encoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, length: int, doc_id: str, text: str) -> DataFrame:
    """Every document's tokens, an end id last, in pieces of at most ``length``; NULL text is empty."""
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = _encoder(tokenizer_json), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                texts = [value or "" for value in part.column("text").to_pylist()]
                for key, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids += end
                    for at in range(0, len(ids), 4 * length):
                        piece = ids[at:at + 4 * length]
                        out.append((key, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(run, StructType([StructField(n, LongType()) for n in names])))


def _price(value: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern: how many items of each size 1.. fit ``capacity`` (knapsack)."""
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        top = min(room, len(value))
        with_item = best[room - top:room][::-1] + value[:top]
        pick = int(with_item.argmax())
        best[room], taken[room] = (with_item[pick], pick + 1) if with_item[pick] > best[room - 1] else (best[room - 1], 0)
    pattern, room = np.zeros(len(value), np.int64), capacity
    while room:
        pattern[taken[room] - 1] += taken[room] > 0
        room -= max(int(taken[room]), 1)
    return float(best[capacity]), pattern


def packing_patterns(demand: np.ndarray, capacity: int, gap: float = 1e-3, steps: int = 4000) -> list[tuple[int, np.ndarray]]:
    """(sequences, items of each size) that cover ``demand[i]`` items of size ``i + 1``.

    Column generation on the linear program, begun with one size per pattern, until the
    price of the best new pattern shows that at most ``gap`` can be gained. Patterns are
    rounded down, and what is left is packed largest first.
    """
    size = len(demand)
    left, out = demand.astype(np.int64).copy(), []
    wanted = np.flatnonzero(demand)
    if len(wanted):
        fit = capacity // (wanted + 1)
        columns = [np.where(np.arange(size) == w, f, 0) for w, f in zip(wanted, fit)]
        inverse, amount = np.diag(1.0 / fit), demand[wanted] / fit
        cost = np.ones(len(wanted))
        for _ in range(steps):
            dual = cost @ inverse
            if dual.min() < -1e-9:  # more items than asked for are allowed
                row = int(dual.argmin())
                entering, price, column = -inverse[:, row], 0.0, None
            else:
                value = np.zeros(size)
                value[wanted] = dual
                gain, column = _price(value, capacity)
                if gain <= 1 + gap:
                    break
                entering, price = inverse @ column[wanted], 1.0
            usable = entering > 1e-9
            if not usable.any():
                break
            ratio = np.full(len(wanted), np.inf)
            ratio[usable] = amount[usable] / entering[usable]
            leaving = int(ratio.argmin())
            step = ratio[leaving]
            amount = np.maximum(amount - step * entering, 0)
            amount[leaving] = step
            inverse[leaving] /= entering[leaving]
            others = np.arange(len(wanted)) != leaving
            inverse[others] -= np.outer(entering[others], inverse[leaving])
            columns[leaving], cost[leaving] = column, price
        for times, column in zip(np.floor(amount + 1e-9).astype(np.int64), columns):
            if times and column is not None:
                out.append((int(times), column))
                left -= times * column
    left = np.maximum(left, 0)
    while left.any():
        pattern, room = np.zeros(size, np.int64), capacity
        for item in np.flatnonzero(left)[::-1]:
            pattern[item] = min(left[item], room // (item + 1))
            room -= pattern[item] * (item + 1)
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        out.append((times, pattern))
        left -= times * pattern
    return out


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document, with its ``sequence_id`` and the ``offset`` there.

    ``tokenizer_json`` is the content of a tokenizers file. Columns: ``doc_id``,
    ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``. A
    NULL or empty text is a piece of one end id; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    capacity = length // UNIT
    pieces = (token_pieces(docs, tokenizer_json, length, doc_id, text)
              .withColumn("_size", F.ceil(F.col("length") / UNIT).cast("int"))
              .withColumn("_slot", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_SLOTS))).checkpoint())
    # One count for each size and slot: a table of fixed size, whatever the corpus.
    slots = pieces.groupBy("_size", "_slot").agg(F.count("*").alias("_n"))
    slots = slots.withColumn("_before", F.sum("_n").over(W.partitionBy("_size").orderBy("_slot")) - F.col("_n"))
    demand = np.zeros(capacity, np.int64)
    for row in pieces.groupBy("_size").count().collect():
        demand[row[0] - 1] = row[1]
    dealt, first = defaultdict(list), 0
    ranks = np.zeros(capacity, np.int64)
    for times, pattern in packing_patterns(demand, capacity):
        for item in np.flatnonzero(pattern):
            dealt[int(item) + 1].append((int(ranks[item]), int(pattern[item]), first))
            ranks[item] += times * pattern[item]
        first += times
    dealt = {k: np.array(v) for k, v in dealt.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, rank = batch.column("_size").to_numpy(), batch.column("_rank").to_numpy()
            sequence = np.zeros(len(rank), np.int64)
            for size in np.unique(sizes):
                own, table = sizes == size, dealt[int(size)]
                start, each, begin = table[np.searchsorted(table[:, 0], rank[own], "right") - 1].T
                sequence[own] = begin + (rank[own] - start) // each
            yield batch.append_column("sequence_id", pa.array(sequence))

    order = W.partitionBy("_size", "_slot").orderBy("doc_id", "start", "ids_crc32")
    ranked = (pieces.join(F.broadcast(slots), ["_size", "_slot"])
              .withColumn("_rank", F.col("_before") + F.row_number().over(order) - 1).drop("_slot", "_n", "_before"))
    placed = ranked.mapInArrow(place, StructType([*ranked.schema.fields, StructField("sequence_id", LongType())]))
    inside = W.partitionBy("sequence_id").orderBy("_size", "_rank")
    return (placed.withColumn("offset", F.sum("length").over(inside) - F.col("length"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))
