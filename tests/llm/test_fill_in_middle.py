"""Rearranged texts: places of cuts against plain sums, exact round trips, and the whole table against DuckDB."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparison import duck, normalise, rows_of
from tessera.llm import fill_in_middle as fim


@pytest.mark.parametrize("size", [0, 1, 2, 15, 16, 17, 255, 256, 257, 5000])
def test_places_are_sums_of_widths(size):
    widths = np.array([random.Random(size).randrange(1, 90) for _ in range(size)], np.int64)
    lanes = fim.skip_list(widths)
    assert [fim.place(lanes, rank) for rank in range(size + 1)] == [0, *np.cumsum(widths).tolist()]
    assert len(lanes[0]) <= fim.STEP


def test_lines_of_awkward_texts():
    for text in ("", "a", "\n", "\n\n", "a\n", "\na", "é\n\U0001f600 漢\r\n x"):
        assert fim.line_widths(text).tolist() == [len(line) for line in re.findall(r"[^\n]*\n|[^\n]+", text)]


def rearranged(spark, texts, **options):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = fim.rearrange(F.col("text"), F.col("doc_id"), **options)
    return rows.select("text", new.alias("new")).withColumn("back", fim.restore(F.col("new.output"), F.col("new.form"))).select("text", "new.*", "back").collect()


def test_round_trip(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "<", "P>", "<S", ">", "<M", "é", "\U0001f600", " ", "\n", "\n"]) for _ in range(rng.randrange(120))) for _ in range(800)]
    found = rearranged(spark, texts)
    assert all(row.back == row.text for row in found)
    marked = [row for row in found if re.search("<[PSM]>", row.text) or not row.text]
    assert marked and all(row.form == "plain" and row.output == row.text and row.prefix_chars is None for row in marked)
    others = [row for row in found if row not in marked]
    assert {row.form for row in others} == {"psm", "spm"}
    for row in others:
        begin, end = row.prefix_chars, row.prefix_chars + row.middle_chars
        prefix, middle, suffix = "<P>" + row.text[:begin], "<M>" + row.text[begin:end], "<S>" + row.text[end:]
        assert row.output == (prefix + suffix if row.form == "psm" else suffix + prefix) + middle


def test_shares(spark):
    forms = [row.form for row in rearranged(spark, ["one\ntwo\n"] * 4000, percent=50, suffix_first=20)]
    assert 0.45 < forms.count("plain") / 4000 < 0.55 and 0.07 < forms.count("spm") / 4000 < 0.13


def test_nulls_long_and_empty(spark, odd_documents):
    new = fim.rearrange(F.col("text"), F.col("doc_id"))
    found = odd_documents.select("doc_id", "text", new.alias("new"))
    assert found.count() == odd_documents.count() and found.limit(0).count() == 0
    by_id = {row.doc_id: row.new for row in found.collect()}
    assert by_id[3] == (0, "plain", None, None, "") and by_id[4] == by_id[3] and by_id[8].n == 1
    digits = hashlib.sha256(b"7:").hexdigest()
    assert by_id[None].form == ("spm" if int(digits[24:32], 16) % 100 < 50 else "psm")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_whole_table_equals_sql(spark, data_root, folder):
    found = fim.rearranged_texts_job(spark, f"{data_root}/{folder}")
    expected = duck(f"{data_root}/{folder}").sql(fim.REARRANGED_TEXTS_SQL).fetchall()
    assert rows_of(found) == sorted((tuple(normalise(value) for value in row) for row in expected), key=repr)
