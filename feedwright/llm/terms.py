"""Terms of whole texts: runs of digits, letters A-Z in lower case and characters beyond ASCII."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedwright.llm.textbytes import flat, rows_of_bytes, span_hashes, word_spans

# Every byte as it stands in a term, and a space for those that part terms.
TERM_BYTES = np.full(256, 0x20, np.uint8)
TERM_BYTES[0x30:0x3A] = np.arange(0x30, 0x3A)
TERM_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)
TERM_BYTES[0x61:0x7B] = np.arange(0x61, 0x7B)
TERM_BYTES[0x80:] = np.arange(0x80, 0x100)


@dataclass(frozen=True)
class Terms:
    """All terms of a column of texts, in order: the row, the 64-bit hash and the bytes of each."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    def word(self, at: int) -> bytes:
        return self.data[self.starts[at]:self.ends[at]].tobytes()


def terms_of(column: pa.Array) -> Terms:
    """The terms of every row; NULL has none."""
    data, offsets = flat(column)
    data = TERM_BYTES[data]
    starts, ends = word_spans(data, offsets)
    return Terms(data, starts, ends, rows_of_bytes(offsets)[starts], span_hashes(data, starts, ends))
