"""Round trips through the file formats, and the scalable ordering operators."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.cumulative import running_totals
from tessera.operators.ranking import rank_all, top_k, with_row_index
from tessera.plans import weblog
from tessera.schemas import columns
from tessera.sources.files import (
    read_csv, read_delimited, read_sequence, read_tuples, write_csv, write_sequence, write_single_json, write_tuples,
)

# made-up values for the test: commas, quotes, line breaks, blanks, long and non-Latin text
ODD_TEXT = ["plain", "", None, "comma, inside", 'quote " inside', '""', "line\nbreak", "  blanks  ",
            "Łódź 合同 Überweisung", "a?b=c&d", "x" * 3000, "\\back\\slash", "trailing,", '"']


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    schema = columns("id int, s string, t string")
    rows = [(i, v, ODD_TEXT[-1 - i]) for i, v in enumerate(ODD_TEXT)] + [(99, "dup", "dup"), (99, "dup", "dup")]
    df = spark.createDataFrame(rows, schema).repartition(3)
    write_csv(df, str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    header = next(p for p in (tmp_path / "csv").iterdir() if p.name.endswith(".csv")).read_text().splitlines()[0]
    assert header == '"id","s","t"'


def test_csv_files_are_bounded(spark, tmp_path):
    rows = spark.range(25).select(F.col("id"), F.concat(F.lit("line\n"), F.col("id").cast("string")).alias("text")).coalesce(1)
    write_csv(rows, str(tmp_path / "csv"), rows_per_file=10)
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 3
    assert sorted(read_csv(spark, str(tmp_path / "csv"), rows.schema).collect()) == sorted(rows.collect())


def test_tuple_text_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, 2, 5.0, 1496177056), (3, 4, 2.5, 0)], "user int, item int, rating double, time bigint")
    write_tuples(df, str(tmp_path / "t"), df.columns)
    lines = sorted(r.value for r in spark.read.text(str(tmp_path / "t")).collect())
    assert lines == ["(1,2,5.0,1496177056)", "(3,4,2.5,0)"]
    assert sorted(read_tuples(spark, str(tmp_path / "t"), df.schema).collect()) == sorted(df.collect())


def test_sequence_file_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("contract", 3), ("合同", 1), (" lead", 2)], "keyword string, n int")
    write_sequence(df, str(tmp_path / "seq"), "keyword", "n")
    back = read_sequence(spark, str(tmp_path / "seq"), "keyword", "n")
    assert sorted(back.collect()) == sorted(df.collect())


def test_single_json_replaces_earlier_output(spark, tmp_path):
    path = str(tmp_path / "report")
    write_single_json(spark.createDataFrame([(1, "a")], "rank int, v string"), path)
    out = write_single_json(spark.createDataFrame([(2, None)], "rank int, v string"), path)
    assert [tuple(r) for r in out.collect()] == [(2, None)]
    assert len([p for p in (tmp_path / "report").iterdir() if p.name.endswith(".json")]) == 1


def test_load_table_twice_does_not_double(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    first = weblog.load_table_job(spark, tables, "law_test", "law_test", location=str(tmp_path / "wh")).count()
    second = weblog.load_table_job(spark, tables, "law_test", "law_test", location=str(tmp_path / "wh")).count()
    assert first == second == weblog.read_hits(spark, tables).count()


@pytest.mark.parametrize("parts", [1, 7])
def test_row_index_is_gap_free_and_layout_independent(spark, parts):
    rng = random.Random(parts)
    values = [(rng.choice([None, "a", "b", "c", "d"]), i) for i in range(500)]
    df = spark.createDataFrame(values, "k string, v int").repartition(parts)
    expected = sorted(values, key=lambda x: (x[0] is not None, x[0] or "", x[1]))
    indexed = with_row_index(df, [F.col("k").asc_nulls_first(), F.col("v").asc()], start=1).collect()
    got = sorted((r.row_index, r.k, r.v) for r in indexed)
    assert [(i, k, v) for i, (k, v) in enumerate(expected, start=1)] == got


def test_rank_all_and_top_k(spark):
    df = spark.createDataFrame([("x", 3), ("y", 3), ("z", 1), (None, 3)], "k string, n int")
    ranked = [(r.rank, r.k) for r in rank_all(df, [F.col("n").desc(), F.col("k").asc_nulls_first()]).orderBy("rank").collect()]
    assert ranked == [(1, None), (2, "x"), (3, "y"), (4, "z")]
    top = [(r.rank, r.k) for r in top_k(df, [F.col("n").desc(), F.col("k").asc_nulls_first()], 2).collect()]
    assert sorted(top) == [(1, None), (2, "x")]


def test_running_totals_match_a_scan(spark):
    rng = random.Random(9)
    rows = [(float(s), rng.randint(0, 5)) for s in rng.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "score double, n int").repartition(5)
    got = {r.score: r.cum_n for r in running_totals(df, [F.col("score").desc()], ["n"]).collect()}
    total = 0
    for score, n in sorted(rows, reverse=True):
        total += n
        assert got[score] == total


def test_delimited_reader_casts_by_position(spark, tmp_path):
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "a.txt").write_text('date\topen\n2020-01-02\t1.5\n2020-01-03\t"2"\n')
    rows = read_delimited(spark, str(tmp_path / "d"), "date string, open string", sep="\t", header=True).collect()
    assert [tuple(r) for r in rows] == [("2020-01-02", "1.5"), ("2020-01-03", '"2"')]


def test_registered_recode_runs_in_sql(spark):
    from tessera.functions.sql import register_recode
    register_recode(spark, "gender_code", {"M": 0, "F": 1, "it's": 2, "back\\slash": 3})
    row = spark.sql("SELECT gender_code('M') a, gender_code('F') b, gender_code('x') c, gender_code(NULL) d, "
                    "gender_code('it''s') e, gender_code('back\\\\slash') f").first()
    assert tuple(row) == (0, 1, None, None, 2, 3)


def test_zip_rows_pairs_by_position(spark):
    from tessera.operators.joins import zip_rows
    a = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([("z",), ("x",), ("y",)], "v string")
    got = sorted((r.k, r.v, r.v_b) for r in zip_rows(a, b, ["k"], ["v"]).collect())
    assert got == [(1, "a", "x"), (2, "b", "y"), (3, "c", "z")]
    with pytest.raises(ValueError):
        zip_rows(a, b.limit(2), ["k"], ["v"])


def test_checked_write_splits_rows_in_one_pass(spark, tmp_path):
    from tessera.sources.files import read_checked, write_checked
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, v string")
    write_checked(df, F.col("v").isNotNull(), str(tmp_path / "all"))
    schema = columns("id int, v string")
    assert sorted(r.id for r in read_checked(spark, str(tmp_path / "all"), schema).collect()) == [1, 3]
    assert [r.id for r in read_checked(spark, str(tmp_path / "all"), schema, "quarantine").collect()] == [2]
    write_checked(df.where("v IS NOT NULL"), F.col("v").isNotNull(), str(tmp_path / "clean"))
    assert read_checked(spark, str(tmp_path / "clean"), schema, "quarantine").count() == 0


def test_percent_rounds_half_up_on_the_exact_quotient(spark):
    from tessera.operators.shares import percent
    row = spark.range(1).select(percent(F.lit(1), F.lit(8), 0).alias("a"), percent(F.lit(1), F.lit(3), 4).alias("b"),
                                percent(F.lit(2), F.lit(3), 4).alias("c"), percent(F.lit(1), F.lit(800), 2).alias("d")
                                ).first()
    assert tuple(row) == (13.0, 33.3333, 66.6667, 0.13)


def test_bucket_columns_and_resize(spark):
    from tessera.operators.layout import parity_bucket, resize, year_bucket
    df = spark.createDataFrame([(-3, "2013-05-01"), (4, "2016-01-01"), (None, None)], "k int, d string")
    rows = df.select(parity_bucket(F.col("k")).alias("p"), year_bucket(F.to_date("d"), [2013, 2014]).alias("y")).collect()
    assert [(r.p, r.y) for r in rows] == [(1, "2013"), (0, "other"), (0, "other")]
    assert resize(df, 5).rdd.getNumPartitions() == 5
    assert resize(df.repartition(4), 2, shuffle=False).rdd.getNumPartitions() == 2
