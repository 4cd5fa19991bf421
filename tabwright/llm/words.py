"""Words of texts: as array columns for SQL work, and as hash arrays for work on Arrow batches."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII characters that separate words made of letters and digits; every non-ASCII character belongs to a word.
NON_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character unchanged."""
    plain = ~text.rlike(r"[^\x00-\x7F]")
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def plain_words(text: Column) -> Column:
    """Array of the lower-cased alphanumeric words of a text; a NULL text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NON_WORD), "")


def count_words(text: Column) -> Column:
    """How many words ``plain_words`` finds; their case does not matter for that."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), NON_WORD), ""))


def spaced_words(text: Column) -> Column:
    """Array of the words that ASCII white space separates, unchanged; a NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def small_batches(batches: Iterator[pa.RecordBatch], text: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of about ``size`` bytes of text, or of one longer text."""
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64)
        piece = np.maximum(np.cumsum(lengths) - 1, 0) // size
        cuts = np.flatnonzero(np.diff(piece, prepend=-1, append=-2)).tolist()
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(low, high - low)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int) -> np.ndarray:
    out = np.full(_SLICE, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes the white-space separated words of whole Arrow batches of texts.

    A word's hash is a polynomial of randomly drawn 64-bit byte codes, so equal words have equal
    hashes in every task, and different words share one with probability of about 2**-64.
    """

    def __init__(self, lower: bool):
        codes = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
        if lower:
            codes[65:91] = codes[97:123]
        self.codes = codes
        self.blank = np.zeros(256, bool)
        self.blank[list(SPACES)] = True
        self.up, self.down = _powers(_BASE), _powers(_BASE_INVERSE)

    def _slice(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words at ``start`` to ``end`` in a piece of data of at most one slice."""
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=sums[1:])
        return (sums[end] - sums[start]) * self.down[start]

    def _long_word(self, data: np.ndarray) -> int:
        """Hash of one word longer than a slice, by the same polynomial."""
        total, shift = 0, 1
        for at in range(0, len(data), _SLICE):
            piece = data[at : at + _SLICE]
            part = int((self.codes[piece] * self.up[: len(piece)]).sum(dtype=np.uint64))
            total = (total + part * shift) % (1 << 64)
            shift = shift * pow(_BASE, _SLICE, 1 << 64) % (1 << 64)
        return total

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(data, word starts, word ends, first word of each text and the count at the end)."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        if not len(data):
            none = np.zeros(0, np.int64)
            return data, none, none, np.zeros(len(texts) + 1, np.int64)
        inside = ~self.blank[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | cut[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | cut[1:-1]
        start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return data, start, end, np.searchsorted(start, offsets)

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the first word of each text with the count at the end."""
        data, start, end, first = self.spans(texts)
        out = np.empty(len(start), np.uint64)
        at = 0
        while at < len(start):
            to = np.searchsorted(end, start[at] + _SLICE, side="right")
            if to == at:
                out[at] = self._long_word(data[start[at] : end[at]])
                at += 1
                continue
            low = start[at]
            out[at:to] = self._slice(data[low : end[to - 1]], start[at:to] - low, end[at:to] - low)
            at = to
        return mix(out), first


def join_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Texts of the words marked in ``kept``, joined by blanks; the rest is as ``WordHasher.spans`` returns it."""
    left = np.flatnonzero(kept)
    ends = np.searchsorted(left, first)
    size = end[left] - start[left] + 1
    last = ends[1:][np.diff(ends) > 0] - 1
    size[last] -= 1
    stop = np.cumsum(size)
    out = data.take(np.arange(size.sum()) - np.repeat(stop - size - start[left], size), mode="clip") if len(left) else np.zeros(0, np.uint8)
    blank = np.ones(len(left), bool)
    blank[last] = False
    out[stop[blank] - 1] = SPACES[0]
    offsets = np.append(0, stop)[ends]
    texts = pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out))
    return texts.cast(pa.string())
