"""Benchmark passages in documents, found through shared q-grams and verified by banded alignment.

A passage of n characters that is copied with at most k edits keeps n + 1 - q(k + 1) of its q-grams, all of them on a
few neighbouring diagonals (place in the document minus place in the passage).  So the shared q-grams are counted in
overlapping bands of diagonals, and only bands that reach this number are aligned.  Case, punctuation and spacing do
not count.  The benchmark is a query set of its own; it is worked through in groups of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm import textblocks
from tessera.session import table_path

Q = 10
EDIT_SHARE = 0.08
GROUP_CHARACTERS = 4_000_000

LEAKS_TYPE = "array<struct<item_id: long, start: long, end: long, edits: int>>"
_LEAKS_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))
_TABLE_BITS = 22
_CODES = textblocks.mix(np.arange(256, dtype=np.uint64) + np.uint64(1))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    count = max(0, len(data) - Q + 1)
    codes, out = _CODES[data], np.zeros(count, np.uint64)
    for step in range(Q):
        out = out * np.uint64(0xD6E8FEB86659FD93) + codes[step : step + count]
    return out


@dataclass
class Passages:
    """Plain benchmark passages with edit budgets and least shared q-grams, and all their q-grams sorted by hash."""

    ids: list[int]
    texts: list[np.ndarray]
    budgets: np.ndarray
    least: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str | None], edit_share: float = EDIT_SHARE) -> Passages:
        """Passages with fewer than q plain characters cannot be told from chance and are left out.

        Where the edit budget would leave no q-gram for certain, it is lowered until one remains.
        """
        kept = []
        for block in textblocks.blocks(pa.array(texts, pa.string())):
            for row in range(block.rows):
                own = block.data[block.offsets[row] : block.offsets[row + 1]]
                plain = np.frombuffer(textblocks.plain(own, np.array([0, len(own)]))[0].tobytes().strip(), np.uint8)
                if len(plain) >= Q:
                    kept.append((ids[block.first + row], plain))
        sizes = np.array([len(plain) for _, plain in kept], np.int64)
        budgets = np.minimum((sizes * edit_share).astype(np.int64), sizes // Q - 1)
        grams = [_gram_hashes(plain) for _, plain in kept]
        flat = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(flat, kind="stable")
        owners = np.repeat(np.arange(len(kept)), [len(own) for own in grams])
        places = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(own)) for own in grams]])
        return cls([own for own, _ in kept], [plain for _, plain in kept], budgets, sizes + 1 - Q * (budgets + 1), flat[order], owners[order], places[order])


def align(passage: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn the passage into a stretch of ``text``, and where that stretch ends.

    Only stretches on the ``width`` diagonals from ``first`` on are tried.
    """
    size, diagonals = len(passage), np.arange(width)
    low, high = max(0, first), max(0, first + size + width)
    exact = text[low:high].tobytes().find(passage.tobytes())
    if exact >= 0:
        return 0, low + exact + size
    window = np.zeros(size + width, np.uint8)  # 0 stands for places outside the text and differs from all characters
    window[low - first : low - first + len(text[low:high])] = text[low:high][: size + width - low + first]
    differs = (np.lib.stride_tricks.sliding_window_view(window, width)[:size] != passage[:, None]).astype(np.int64) - diagonals
    costs = np.zeros(width + 1, np.int64)
    costs[-1] = size + 1
    skip = 1 - diagonals
    for row in range(size):
        best = np.minimum(costs[:-1] + differs[row], costs[1:] + skip)
        costs[:-1] = np.minimum.accumulate(best) + diagonals  # characters that only the text has
    ends = size + first + diagonals
    costs = np.where((ends >= 0) & (ends <= len(text)), costs[:-1], size)
    best = int(costs.argmin())
    return int(costs[best]), int(ends[best])


def _bands(hits: np.ndarray, owners: np.ndarray, starts: np.ndarray, passages: Passages) -> np.ndarray:
    """Text, passage and band (rows of three) wherever enough shared q-grams fall in one band of diagonals."""
    step = passages.budgets[owners] + 1
    band = np.floor_divide(starts, step)
    rows = np.concatenate([np.column_stack([hits, owners, band]), np.column_stack([hits, owners, band - 1])])
    rows = rows[np.lexsort(rows.T[::-1])]
    new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(1))) if len(rows) else np.zeros(0, int)
    counts = np.diff(np.append(new, len(rows)))
    return rows[new[counts >= passages.least[rows[new, 1]]]]


def find(texts: pa.Array, passages: Passages) -> list[list[dict]]:
    """For every text, its leaked passages with their code points and edits, each stretch once."""
    table = np.zeros(1 << _TABLE_BITS, bool)
    shift = np.uint64(64 - _TABLE_BITS)
    table[(passages.grams >> shift).astype(np.int64)] = True
    out: list[list[dict]] = []
    for block in textblocks.blocks(texts):
        found: list[list[dict]] = [[] for _ in range(block.rows)]
        out += found
        seen: list[list[tuple[int, int]]] = [[] for _ in range(block.rows)]
        data, at = textblocks.plain(block.data, block.offsets)
        borders = np.searchsorted(at, block.offsets)
        grams = _gram_hashes(data)
        places = np.flatnonzero(table[(grams >> shift).astype(np.int64)])
        text = np.searchsorted(borders, places, "right") - 1
        inside = places + Q <= borders[text + 1]
        places, text = places[inside], text[inside]
        low = np.searchsorted(passages.grams, grams[places], "left")
        count = np.searchsorted(passages.grams, grams[places], "right") - low
        each = np.repeat(np.arange(len(places)), count)
        gram = np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(each))
        starts = places[each] - borders[text[each]] - passages.places[gram]
        for row, own, band in _bands(text[each], passages.owners[gram], starts, passages):
            budget, passage = int(passages.budgets[own]), passages.texts[own]
            own_text = data[borders[row] : borders[row + 1]]
            first, width = int(band) * (budget + 1) - budget, 2 * (budget + 1) + 2 * budget
            if any(other == own and first <= begun <= first + width for other, begun in seen[row]):
                continue  # the overlapping band has found it
            edits, end = align(passage, own_text, first, width)
            if edits > budget:
                continue
            start = end - len(passage)
            if edits:
                start = end - align(passage[::-1], own_text[:end][::-1], -budget, 2 * budget + 1)[1]
            seen[row].append((own, start))
            places_of = at[borders[row] : borders[row + 1]] - block.offsets[row]
            raw = block.data[block.offsets[row] : block.offsets[row + 1]]
            points = [int(np.count_nonzero((raw[:stop] & 0xC0) != 0x80)) for stop in (places_of[start], places_of[end - 1] + 1)]
            found[row].append({"item_id": passages.ids[own], "start": points[0], "end": points[1], "edits": edits})
    return out


def leaks(text: str | Column, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> Column:
    """The benchmark passages in every text; an empty array for a null text or an empty benchmark.

    The passages go to the tasks in groups of about ``GROUP_CHARACTERS``; each group has its own pass over a text.
    """
    rows = benchmark.where("text is not null").select("item_id", "text")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = -(-size // GROUP_CHARACTERS)

    def finder(passages: Passages) -> Column:
        @arrow_udf(LEAKS_TYPE)
        def found(texts: pa.Array) -> pa.Array:
            return pa.array(find(texts, passages), _LEAKS_ARROW)

        return found.asNondeterministic()(text)

    parts = []
    for group in range(groups):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).distinct().orderBy("item_id", "text").collect()
        parts.append(finder(Passages.of([row.item_id for row in own], [row.text for row in own], edit_share)))
    return reduce(F.concat, parts) if parts else F.array().cast(LEAKS_TYPE)


def drop_leaked(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents without a benchmark passage, with their own columns."""
    return documents.withColumn("_leaks", leaks("text", benchmark, edit_share)).where(F.size("_leaks") == 0).drop("_leaks")


def leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document: where it lies, and how many edits it differs by."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    found = documents.select("doc_id", leaks("text", spark.read.parquet(table_path(tables_dir, "benchmark"))).alias("leaks"))
    return found.select("doc_id", F.inline("leaks"))
