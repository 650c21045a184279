"""Packed documents hold every id once, fill their sequences and are rarely cut."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing

WORDS = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], WORDS)


def check(pieces, expected, size):
    """``expected`` has the ids of each document; pieces must give them back and tile their sequences."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in pieces:
        documents[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.length == len(row.ids) > 0 and row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
    assert documents.keys() == expected.keys()
    for key, rows in documents.items():
        rows.sort(key=lambda row: row.start)
        assert [row.start for row in rows] == np.cumsum([0, *(row.length for row in rows[:-1])]).tolist()
        assert [one for row in rows for one in row.ids] == expected[key] and {row.doc_tokens for row in rows} == {len(expected[key])}
    short = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == size or end < size and end & (end - 1) == 0
        short += end < size
    assert short <= size.bit_length()
    assert sorted(sequences) == list(range(len(sequences)))


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_whole_table(spark, data_root, tokenizer, folder):
    documents = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").dropDuplicates(["doc_id"])
    encode = Tokenizer.from_file(tokenizer)
    expected = {row.doc_id: encode.encode(row.text or "", add_special_tokens=False).ids + [2] for row in documents.collect()}
    found = packing.pack(documents, tokenizer, last=2, by_words=True).collect()
    check(found, expected, 4096)


def test_whole_texts_and_small_sequences(spark, tokenizer):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["tea", "Ünïted", "́x", "don't", "<|endoftext|>", "12.5", "a.b,c", "end.", ".", "\U0001f600\n"], k=rng.randrange(90))) for _ in range(900)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    encode = Tokenizer.from_file(tokenizer)
    expected = {key: encode.encode(text, add_special_tokens=False).ids + [5] for key, text in enumerate(texts)}
    for by_words in (False, True):
        pieces = packing.pack(documents, tokenizer, last=5, size=64, by_words=by_words)
        check(pieces.collect(), expected, 64)
    whole = packing.sequences(pieces)
    assert whole.selectExpr("sum(size(ids))").first()[0] == sum(map(len, expected.values()))


def test_few_rests_are_cut():
    rng = np.random.default_rng(4)
    for lengths in (rng.lognormal(6, 1, 200_000).astype(int) % 4095 + 1, np.full(90_000, 3000), np.append(np.full(90_000, 3000), rng.integers(1, 900, 90_000))):
        counts = np.bincount(lengths, minlength=4096)
        plan = packing.make_plan(counts, 10)
        assert plan.end == 10 * 4096 + lengths.sum()
        ends = np.append(np.where(plan.lengths[1:] == plan.lengths[:-1], plan.firsts[1:], counts[plan.lengths[:-1]]), counts[plan.lengths[-1]])
        assert np.bincount(plan.lengths, ends - plan.firsts, 4096).tolist() == counts.tolist()
    cut = []
    for size in (20_000, 200_000):
        lengths = rng.lognormal(6, 1, size).astype(int) % 4095 + 1
        plan = packing.make_plan(np.bincount(lengths, minlength=4096), 0)
        last = np.flatnonzero(plan.copies == 0)
        cut.append(sum(np.bincount(lengths, minlength=4096)[plan.lengths[last]] - plan.firsts[last]) / size)
    assert max(cut) < 0.05


def test_odd_rows(odd_documents, tokenizer):
    assert packing.pack(odd_documents.limit(0), tokenizer, last=2).isEmpty()
    found = packing.pack(odd_documents, tokenizer, last=2, by_words=True)
    assert found.agg({"length": "sum"}).first()[0] == found.where("start = 0").agg({"doc_tokens": "sum"}).first()[0]
    assert found.where("start = 0").count() == odd_documents.count()
    assert {(row.doc_id, row.length) for row in found.where("doc_id in (3, 4, 5)").collect()} == {(3, 1), (4, 1), (5, 1)}
