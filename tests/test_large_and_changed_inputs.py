"""Numbers beyond the usual range, null fields, replaced tables, and feeds stored as folders."""

import datetime

import pytest

from tessera.plans import classify, reviews, weblog
from tessera.sources.files import write_lines


def test_huge_numbers_lose_no_line(spark):
    lines = ["1," + "1" + "0" * 20 + ",2", "0,0,0", "1,2.5,3", "1,x,3", "9" * 38 + "," + "9" * 38, "1,-1"]
    points = spark.createDataFrame(list(enumerate(lines)), "point_id long, line string")
    good, bad = classify.clean_points(points)
    assert {row.point_id: row.line for row in good.collect()} == {0: lines[0], 2: "1,2,3", 4: lines[4]}
    assert [row.point_id for row in bad.collect()] == [3]


def test_backslash_is_literal_in_patterns(spark):
    hits = spark.createDataFrame([("http://x/a\\b",), ("http://x/ab",)], "visiturl string")
    assert weblog.pagination_counts(hits, ["%/a\\b"]).first().count_num == 1


def test_text_lines_keep_null_fields(spark, tmp_path):
    write_lines(spark.createDataFrame([(1, None, 3)], "a int, b int, c int"), f"{tmp_path}/lines")
    assert spark.read.text(f"{tmp_path}/lines").first().value == "1,,3"


def test_replaced_reviews_give_new_answers(spark, tmp_path):
    path, schema = f"{tmp_path}/meal_reviews.parquet", "user_id string, meal_id string, rating double, review string, review_time long"
    for users in (3, 5):
        rows = spark.createDataFrame([(f"u{n}", "m", 4.0, "", 1_777_600_000 + n) for n in range(users)], schema)
        rows.write.mode("overwrite").parquet(path)
        assert reviews.user_dictionary_job(spark, str(tmp_path)).count() == users
