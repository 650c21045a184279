"""Packing documents into sequences of one length with next to no padding and few cuts.

A document gives as many whole sequences as it fills; the rest of it must share one.  How many documents have a rest of
which length is a histogram with one bin per length, whatever the size of the corpus, and the whole plan is made from it:

1. Shallow combinations are listed: a number of equal rests, alone or with one other rest, that fill a sequence exactly.
2. Non-negative least squares solves how often each one is used, so that together they use up the histogram.
3. These numbers are rounded down to what is there.  Residual rests are packed greedily, longest first, wherever that
   fills a sequence exactly.  What is left is laid end to end and cut at the borders of sequences.

Every document finds its place by its rank among those with a rest of its length.  Ranks come from counts per task and
length, so that nothing is sorted and no length, however common, meets in one task.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import textblocks
from tessera.session import run_dir, table_path

ROUNDS = 500  # of the least-squares solution; about 1 % of the histogram is then left over
_BLOCK_BYTES = 4 << 20  # of text: larger ones repeat more words
_REMEMBERED = 48 << 20  # bytes of words and ids that a worker keeps


class Plan(NamedTuple):
    """Where the rests of documents go, as positions in all sequences laid end to end.

    Slots are sorted by length and first rank.  A slot's ``copies`` follow each other in one sequence, the next ones
    stand in the next sequence; slots without copies hold all their rests one after the other.
    """

    lengths: np.ndarray
    firsts: np.ndarray
    copies: np.ndarray
    positions: np.ndarray
    end: int  # of all sequences


def combinations(counts: np.ndarray) -> np.ndarray:
    """Rows of a length, its copies, and another length or 0, of which there are some, that fill a sequence exactly."""
    size, lengths, found = len(counts), np.flatnonzero(counts), []
    for copies in range(1, size // lengths[0] + 1 if len(lengths) else 0):
        own = lengths[lengths * copies <= size]
        other = size - copies * own
        good = ((other == 0) | (counts[other] > 0)) & (other != own) & ((copies > 1) | (other < own))
        found.append(np.column_stack([own, np.full_like(own, copies), other])[good])
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def solve(counts: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How often to use each combination: least squares under non-negative numbers, by multiplicative steps."""
    own, copies, other = columns.T
    wanted = counts.astype(float)
    times, goal = np.ones(len(columns)), copies * wanted[own] + wanted[other]
    for _ in range(ROUNDS):
        used = np.bincount(own, copies * times, len(counts)) + np.bincount(other, times, len(counts))
        used[0] = 0
        times *= goal / np.maximum(copies * used[own] + used[other], 1e-12)
    return times


def _fill(lengths: list[int], left: list[int]) -> list[tuple[int, int]] | None:
    """The longest rest and the longest that still fit, as lengths with copies, if they fill a sequence exactly."""
    room, at, found = len(left), len(lengths), []
    while room and at:
        at = bisect_right(lengths, room, hi=at) - 1
        if at < 0:
            break
        copies = min(left[lengths[at]], room // lengths[at])
        room -= copies * lengths[at]
        found.append((lengths[at], copies))
    return None if room else found


def make_plan(counts: np.ndarray, windows: int) -> Plan:
    """Places for ``counts[n]`` rests of each length n, after ``windows`` whole sequences."""
    size = len(counts)
    counts = np.append(0, counts[1:])  # no rest, no place
    left, taken, slots = counts.tolist(), [0] * size, []

    def use(lengths: list[tuple[int, int]], times: int, sequence: int) -> int:
        position = sequence * size
        for length, copies in lengths:
            slots.append((length, taken[length], copies, position))
            taken[length] += copies * times
            left[length] -= copies * times
            position += copies * length
        return sequence + times

    sequence, columns = windows, combinations(counts)
    times = solve(counts, columns)
    for column in np.argsort(-times, kind="stable"):
        own, copies, other = columns[column].tolist()
        rounded = min(int(times[column]), left[own] // copies, left[other] if other else left[own])
        if rounded:
            sequence = use([(own, copies), (other, 1)] if other else [(own, copies)], rounded, sequence)

    lengths, last = [length for length in range(size) if left[length]], []
    while lengths:
        found = _fill(lengths, left)
        if found:
            sequence = use(found, min(left[length] // copies for length, copies in found), sequence)
            lengths = [length for length in lengths if left[length]]
        else:
            last.append(lengths.pop())
    position = sequence * size
    for length in last:
        slots.append((length, taken[length], 0, position))
        position += left[length] * length
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    return Plan(*slots.T, position)


class _Encoder:
    """Encodes each distinct word once, until there are too many to remember."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.ends = pa.array([], pa.large_string()), np.empty(0, np.int32), np.zeros(1, np.int64)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """The number of each distinct word; ``ids[ends[number] : ends[number + 1]]`` are its ids, until the next call."""
        if self.words.nbytes + self.ids.nbytes > _REMEMBERED:
            self._forget()
        known = pc.index_in(words, value_set=self.words)
        new, numbers = known.is_null(), known.fill_null(0).to_numpy().astype(np.int64)
        others = words.filter(new)
        numbers[np.asarray(new)] = len(self.words) + np.arange(len(others))
        for first in range(0, len(others), 1 << 15):
            own = others.slice(first, 1 << 15).to_pylist()
            encoded = self.tokenizer.encode_batch([own], add_special_tokens=False, is_pretokenized=True)[0]
            sizes = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(own))
            self.ids, self.ends = np.append(self.ids, np.array(encoded.ids, np.int32)), np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        self.words = pa.concat_arrays([self.words, others])
        return numbers


_encoder = lru_cache(maxsize=1)(_Encoder)  # workers go on to other tasks of the same job


def _ids(column: pa.Array, encoder: _Encoder, by_words: bool, last: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: its first row, all ids, and each text's range in them; every text ends with ``last``."""
    for block in textblocks.blocks(column, _BLOCK_BYTES, lower=False):
        if by_words:
            words = textblocks.words_and_marks(block)
            data, firsts, sizes = textblocks.joined(block.data), words.firsts, words.ends - words.starts
        else:
            data, firsts, sizes = block.data, np.arange(block.rows + 1), np.diff(block.offsets)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        words = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        words = encoder.numbers(words.dictionary)[words.indices.to_numpy()]

        starts, sizes = encoder.ends[words], encoder.ends[words + 1] - encoder.ends[words]
        ends = np.cumsum(sizes)
        ids = encoder.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]
        text_ends = np.append(0, ends)[firsts[1:]]
        yield block.first, np.insert(ids, text_ends, last), np.append(0, text_ends + np.arange(1, block.rows + 1))


def _ranks(values: np.ndarray, before: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums of the weights of earlier equal values, added to and kept in ``before``."""
    order = np.argsort(values, kind="stable")
    sums = np.cumsum(weights[order]) - weights[order]
    firsts = np.append(True, values[order][1:] != values[order][:-1])
    out = np.empty(len(values), np.int64)
    out[order] = sums - np.repeat(sums[firsts], np.diff(np.append(np.flatnonzero(firsts), len(values))))
    out += before[values]
    np.add.at(before, values, weights)
    return out


def _tokenize(batches: Iterator[pa.RecordBatch], tokenizer: str, by_words: bool, last: int, size: int) -> Iterator[pa.RecordBatch]:
    """Ids of every document, and how many rests of its length, and sequences of their documents, its task had before."""
    encoder, task = _encoder(tokenizer), TaskContext.get().partitionId()
    rests_before, windows_before = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for batch in batches:
        for first, ids, bounds in _ids(batch.column("text"), encoder, by_words, last):
            windows, rests = np.divmod(np.diff(bounds), size)
            columns = {
                "doc_id": batch.column("doc_id").slice(first, len(rests)), "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                "task": pa.array(np.full(len(rests), task, np.int32)), "rest": pa.array(rests.astype(np.int32)), "windows": pa.array(windows),
                "rests_before": pa.array(_ranks(rests, rests_before, np.ones_like(rests))), "windows_before": pa.array(_ranks(rests, windows_before, windows)),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _cut(position: np.ndarray, length: np.ndarray, size: int, end: int) -> tuple[np.ndarray, ...]:
    """Pieces of ranges of positions: range, sequence, offset and length.

    The last sequence, if not full, is cut into shorter ones whose lengths are powers of two.
    """
    full, tail = divmod(end, size)
    bits = [1 << bit for bit in reversed(range(size.bit_length())) if tail & 1 << bit]
    short = full * size + np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])  # where short sequences begin
    sequence = lambda at: np.where(at < full * size, at // size, full + np.searchsorted(short, at, "right") - 1)
    first = sequence(position)
    pieces = sequence(position + length - 1) - first + 1
    owner = np.repeat(np.arange(len(position)), pieces)
    number = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = lambda at: np.where(at <= full, at * size, short[np.clip(at - full, 0, len(short) - 1)])
    start = np.maximum(position[owner], begin(number))
    return owner, number, start - begin(number), np.minimum((position + length)[owner], begin(number + 1)) - start


def _pieces(batches: Iterator[pa.RecordBatch], plan: Plan, size: int) -> Iterator[pa.RecordBatch]:
    """The pieces of every document in the order of its ids."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rests, windows, rank, window = (batch.column(name).to_numpy().astype(np.int64) for name in ("rest", "windows", "rank", "window"))
        with_rest = np.flatnonzero(rests)
        length, rank = rests[with_rest], rank[with_rest]
        scale = max(int(rank.max(initial=0)), int(plan.firsts.max(initial=0))) + 1
        slot = np.searchsorted(plan.lengths * scale + plan.firsts, length * scale + rank, "right") - 1
        if len(slot):
            along, copies = rank - plan.firsts[slot], plan.copies[slot]
            sequences, place = np.divmod(along, np.maximum(copies, 1))
            position = plan.positions[slot] + np.where(copies > 0, sequences * size + place * length, along * length)
        else:
            position = rank

        owner = np.concatenate([np.repeat(np.arange(len(rests)), windows), with_rest])
        inner = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        whole = (np.repeat(window, windows) + inner) * size
        order = np.argsort(owner, kind="stable")  # whole sequences first, then the rest
        lengths = np.concatenate([np.full(len(whole), size), length])[order]
        part, sequence, offset, pieces = _cut(np.concatenate([whole, position])[order], lengths, size, plan.end)
        owner = owner[order][part]

        lists = batch.column("ids")
        ids, bounds = lists.flatten(), np.concatenate([[0], np.cumsum(pieces)])
        raw = np.ascontiguousarray(ids.to_numpy(), "<u4")
        totals = rests + windows * size
        columns = {
            "doc_id": batch.column("doc_id").take(pa.array(owner)), "start": pa.array(bounds[:-1] - (np.cumsum(totals) - totals)[owner]), "length": pa.array(pieces),
            "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids), "ids_crc32": pa.array([zlib.crc32(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64()),
            "doc_tokens": pa.array(totals[owner]), "sequence_id": pa.array(sequence), "offset": pa.array(offset),
        }
        yield pa.RecordBatch.from_pydict(columns)


def pack(documents: DataFrame, tokenizer: str, last: int, size: int = 4096, by_words: bool = False) -> DataFrame:
    """The pieces of all documents: ``doc_id``, ``start``, ``length``, ``ids``, their ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``.

    ``tokenizer`` is the path of a tokenizer's JSON file on the machine that makes the plan.  Every document ends with
    the id ``last``; null and empty texts have only that one.  Sequences have ``size`` ids, except for a few last ones whose
    lengths are powers of two.  ``by_words`` encodes each distinct word once, which is much faster; it is right for
    tokenizers that drop white space, join nothing across it, and join no letter with a following full stop, comma or the like.  Repeated rows are packed each on their own.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "packing")
    with open(tokenizer, encoding="utf-8") as file:
        tokenize = partial(_tokenize, tokenizer=file.read(), by_words=by_words, last=last, size=size)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, ids array<int>, task int, rest int, windows long, rests_before long, windows_before long"

    def save(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    tokens = save(documents.select("doc_id", "text").mapInArrow(tokenize, schema), "tokens")
    tasks = save(tokens.groupBy("rest", "task").agg(F.count("*").alias("n"), F.sum("windows").alias("windows")), "tasks")
    totals = tasks.groupBy("rest").agg(F.sum("n").alias("n"), F.sum("windows").alias("windows")).toPandas()  # one row per length
    counts, windows = (np.bincount(totals["rest"], totals[name], size).astype(np.int64) for name in ("n", "windows"))
    plan = make_plan(counts, int(windows.sum()))

    earlier = Window.partitionBy("rest").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    before = spark.createDataFrame([(length, int(first)) for length, first in enumerate(np.cumsum(windows) - windows)], "rest int, first long")
    before = tasks.join(before, "rest").select("rest", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rank"), (F.col("first") + F.coalesce(F.sum("windows").over(earlier), F.lit(0))).alias("window"))
    before = save(before, "before")  # its size is known before the join, so that ids are shuffled only if it is large
    placed = tokens.join(before, ["rest", "task"]).select("doc_id", "ids", "rest", "windows", (F.col("rests_before") + F.col("rank")).alias("rank"), (F.col("windows_before") + F.col("window")).alias("window"))
    schema = f"doc_id {id_type}, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return placed.mapInArrow(partial(_pieces, plan=plan, size=size), schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of every sequence, put together from its pieces."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # a sequence has a fixed number of ids at most
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda piece: piece["ids"])).alias("ids"))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 4096 ids of the word tokenizer in ``TOKENIZER_DIR``; id 2 ends a document."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), last=2, by_words=True).drop("ids")
