"""Whole texts as flat UTF-8 arrays, so that numpy handles many documents at once.

An Arrow column of texts already is one byte buffer with row offsets. The
helpers below hash words, lines and word windows of that buffer without a
Python object per word. A NULL text counts as empty everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Texts are processed in slices of about this many bytes (one text at least), which
# bounds the memory of a task whatever the number of rows in a batch.
SLICE_BYTES = 2_000_000
SLICE_ROWS = 2048

# Space, tab, line feed, vertical tab, form feed and carriage return.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_CODES = CODES.copy()
LOWER_CODES[65:91] = CODES[97:123]
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that any of their bits can be used alone."""
    out = values ^ (values >> np.uint64(33))
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(32)
    return out


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, and the offset at which each row starts (one more at the end)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows with about ``SLICE_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start, n = 0, len(sizes)
    while start < n:
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + SLICE_BYTES, "right"))
        stop = min(max(stop, start + 1), start + SLICE_ROWS, n)
        yield batch.slice(start, stop - start)
        start = stop


def with_text_columns(df: DataFrame, text: str, fields: list[StructField],
                      compute: Callable[[pa.Array], list]) -> DataFrame:
    """``df`` with columns that ``compute`` derives from the text column, slice by slice.

    A column of ``df`` with the name of a new one is replaced.
    """
    names = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    wanted = [f.name for f in kept]
    source = df.select(*{*wanted, text}) if text.lower() in names else df.select(*wanted)
    types = [f.dataType for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        arrow = [to_arrow_type(t) for t in types]
        for batch in batches:
            for part in slices(batch, text):
                new = [pa.array(v, type=t) for v, t in zip(compute(part.column(text)), arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in wanted), *new],
                                                 [*wanted, *(f.name for f in fields)])

    return source.mapInArrow(run, StructType([*kept, *fields]))


def rows_of_bytes(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every run of non-separator bytes; no word crosses a row."""
    inside = ~SEPARATOR[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = CODES) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal spans wherever they lie."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    factors = np.full(len(data) + 1, BASE, dtype=np.uint64)
    factors[0] = 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * np.cumprod(factors)[:-1], out=sums[1:])
    factors[1:] = BASE_INVERSE
    return mix((sums[ends] - sums[starts]) * np.cumprod(factors)[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of ``width`` words inside one row."""
    count = max(len(words) - width + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = mix(out * np.uint64(BASE) + words[i:i + count])
    first = np.flatnonzero(rows[:count] == rows[width - 1:width - 1 + count]) if count else np.zeros(0, np.int64)
    return out[first], first


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks over ``keys``: its value occurs more than once; its value occurred before."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    often, again = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    often[order] = same[1:] | same[:-1]
    again[order] = same[:-1]
    return often, again


# Classes that each byte belongs to, for one pass of counting.
BLANK, TAIL, LOWER, UPPER, DIGIT, SYMBOL, PIPE, MARK, WIDE, OTHER = range(10)
BYTE_CLASS = np.full(256, OTHER, dtype=np.int64)
BYTE_CLASS[SEPARATOR] = BLANK
BYTE_CLASS[0x80:0xC0] = TAIL
BYTE_CLASS[0xC0:] = WIDE
BYTE_CLASS[97:123] = LOWER
BYTE_CLASS[65:91] = UPPER
BYTE_CLASS[48:58] = DIGIT
BYTE_CLASS[list(b"#*$%&<>")] = SYMBOL
BYTE_CLASS[ord("|")] = PIPE
BYTE_CLASS[list(b"!?")] = MARK


def statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each whole text: characters by class, words, lines, and repeats of both.

    ``dup_lines`` counts lines with a word that equal an earlier line;
    ``repeat_words`` counts words inside three-word windows that occur twice or more.
    """
    data, offsets = flat(column)
    n = len(offsets) - 1
    rows = rows_of_bytes(offsets)
    classes = np.bincount(rows * np.int64(10) + BYTE_CLASS[data], minlength=10 * n).reshape(n, 10)
    starts, ends = word_spans(data, offsets)
    word_rows = rows[starts]
    words = span_hashes(data, starts, ends)

    breaks = np.flatnonzero(data == 10) + 1
    line_starts = np.union1d(offsets[:-1], breaks)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))[:len(line_starts)]
    if len(data):
        line_ends -= data[line_ends - 1] == 10
    filled = np.unique(np.searchsorted(line_starts, starts, "right") - 1)
    line_rows = rows[line_starts[filled]] if len(filled) else np.zeros(0, np.int32)
    lines = span_hashes(data, line_starts[filled], line_ends[filled])
    _, again = repeated(mix(lines + line_rows.astype(np.uint64) * np.uint64(BASE)))

    windows, first = window_hashes(words, word_rows, 3)
    often, _ = repeated(mix(windows + word_rows[first].astype(np.uint64) * np.uint64(BASE)))
    covered = np.zeros(len(words), dtype=bool)
    for i in range(3):
        covered[first[often] + i] = True

    count = lambda where: np.bincount(where, minlength=n).astype(np.int64)
    return {"words": count(word_rows), "chars": classes[:, LOWER:].sum(axis=1), "lines": count(line_rows),
            "symbols": classes[:, SYMBOL] + classes[:, PIPE], "pipes": classes[:, PIPE], "marks": classes[:, MARK],
            "upper": classes[:, UPPER], "digits": classes[:, DIGIT],
            "letters": classes[:, LOWER] + classes[:, UPPER] + classes[:, WIDE],
            "dup_lines": count(line_rows[again]), "repeat_words": count(word_rows[covered])}
