"""Vectorized word work on Arrow string columns.

Whole texts are handled as UTF-8 bytes: A-Z are lower-cased and words are maximal runs of bytes other than
the blanks 0x20 and 0x09-0x0D, so a word never splits a character.  A batch is cut into blocks of bounded
byte size (one text is never split), which bounds the memory of a task at a fixed multiple of its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 1 << 14

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARK = np.zeros(256, bool)
_MARK[[*b".,;:!?"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes with only letters and digits, each run of other characters as one blank, and their places.

    Capitals with Latin-1 accents are lower-cased too.  A run of other characters ends at its text's border.
    """
    out = np.where(_PLAIN[data], data, 0x20).astype(np.uint8)
    accented = np.zeros(len(out), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] <= 0x9E)
    out[accented] += 0x20
    kept = np.ones(len(out), bool)
    kept[1:] = (out[1:] != 0x20) | (out[:-1] != 0x20)
    kept[offsets[:-1][offsets[:-1] < len(out)]] = True
    at = np.flatnonzero(kept)
    return out[at], at


_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


class Words(NamedTuple):
    """The words of a block: byte ranges in it, and per text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray  # texts + 1 positions in starts


class Block(NamedTuple):
    """Consecutive rows of a string column: lower-cased bytes, and each text's start (rows + 1 offsets)."""

    first: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES, lower: bool = True) -> Iterator[Block]:
    """Blocks of about ``size`` bytes of a string column; nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = min(max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1), first + BLOCK_ROWS, len(column))
        part = data[offsets[first] : offsets[last]]
        yield Block(first, last - first, _LOWER[part] if lower else part, offsets[first : last + 1] - offsets[first])
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of true values that do not cross a text's border."""
    starts, ends = inside.copy(), inside.copy()
    if len(inside):
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = offsets[:-1][offsets[1:] > offsets[:-1]]
        starts[filled] = inside[filled]
        lasts = offsets[1:][offsets[1:] > offsets[:-1]] - 1
        ends[lasts] = inside[lasts]
    first = np.flatnonzero(starts)
    return Words(first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets))


def words(block: Block) -> Words:
    """All words of a block."""
    return runs(~_BLANK[block.data], block.offsets)


def words_and_marks(block: Block) -> Words:
    """All words of a block, those cut in two that have a letter A-Z or a-z before one of the marks ``.,;:!?``."""
    whole = words(block)
    cut = _LETTER[block.data[:-1]] & _MARK[block.data[1:]]
    cut[block.offsets[(block.offsets > 0) & (block.offsets < len(block.data))] - 1] = False
    starts, ends = (np.sort(np.append(own, np.flatnonzero(cut) + 1), kind="stable") for own in (whole.starts, whole.ends))
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def joined(data: np.ndarray) -> np.ndarray:
    """The bytes of all words, side by side."""
    return data[~_BLANK[data]]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, equal for equal bytes, in time that does not depend on their lengths."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _powers(_BASE, len(data)), out=sums[1:])
    shift = _powers(_BASE_INVERSE, len(data) + 1)
    return mix((sums[ends] - sums[starts]) * shift[starts])


def shingle_hashes(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the text of each.

    A text with fewer words gives its whole sequence as one shingle; one without words gives none.
    """
    counts = np.diff(firsts)
    text = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(hashes)) - firsts[text]
    whole = np.minimum(counts, size)[text]
    begins = np.flatnonzero(position + whole <= counts[text])
    out = np.zeros(len(begins), np.uint64)
    for step in range(size):
        used = step < whole[begins]
        at = np.minimum(begins + step, len(hashes) - 1)
        out = np.where(used, (out + hashes[at]) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(step + 1), out)
    return mix(out), text[begins]


def distinct(values: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values (below 2**48) per text, and the range of each text (texts + 1 positions).

    Two different 64-bit hashes cut to 48 bits fall together once in 10**14 pairs; a text of 20,000 words has 10**8.
    """
    cells = np.sort(text.astype(np.uint64) << np.uint64(48) | values)
    new = np.ones(len(cells), bool)
    new[1:] = cells[1:] != cells[:-1]
    cells = cells[new]
    return cells & np.uint64((1 << 48) - 1), np.searchsorted(cells, np.arange(texts + 1, dtype=np.uint64) << np.uint64(48))
