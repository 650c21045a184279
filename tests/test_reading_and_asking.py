"""Typed JSON, delimited files, one bucket of a layout, SQL questions, and users common to two sets."""

from __future__ import annotations

import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from comparison import rows_of
from tessera.plans import events, quotes, reviews
from tessera.schemas import columns
from tessera.sources import catalog, files
from tessera.sources.catalog import query
from tessera.sources.files import read_checked, read_csv, read_quoted, write_csv, write_quoted

# made-up member texts: those that hold one object with a whole number under k, and those that do not
FITTING = {'{"k": 69}': 69, ' \n{"a": [1, {"k": "x"}], "k": -5}\t': -5, '{"k":9223372036854775807}': 2**63 - 1, '{"\\u006b":7}': 7, '{"b":1e400,"k":0}': 0}
OTHERS = [None, "", "null", "5", "{}", '{"k": "69"}', '{"K": 69}', '{"k": 69.0}', '{"k": 1e2}', '{"k": null}', '{"k": true}', '{"k": [1]}', '{"k":9223372036854775808}',
          '[{"k": 1}]', '{"a": {"k": 1}}', "{'k': 1}", "{k: 1}", '{"k": 01}', '{"k": 1,}', '{"k": 1', '{"k": 1} x', '{"k": 1}{"k": 2}', '{"k": 1}, 2', '{"k": 1}],["', '{"k": 1} ']


def test_only_whole_numbers_are_typed(spark, tmp_path):
    when = datetime.datetime(2026, 5, 1, 12)
    rows = [(n, when, None, "view", 0.5, text) for n, text in enumerate([*FITTING, *OTHERS, OTHERS[5]])]
    made = spark.createDataFrame(rows, events.EVENTS_SCHEMA)
    events.write_parsed(made, str(tmp_path / "events"))
    parsed = read_checked(spark, str(tmp_path / "events"), events.PARSED_SCHEMA)
    assert {row.event_id: row.k for row in parsed.collect()} == dict(enumerate(FITTING.values()))
    rest = read_checked(spark, str(tmp_path / "events"), events.EVENTS_SCHEMA, "quarantine")
    kept = rest.unionByName(made.join(parsed.select("event_id"), "event_id", "left_semi").select(rest.columns))
    assert rows_of(kept) == rows_of(made)


def test_delimited_text_keeps_every_value(spark, tmp_path):
    schema = columns("name string, n double, note string")
    rows = [(None, None, ""), ("", 1.5, None), ('a "quoted", value', -0.1, "  blanks  "), ('""', float("inf"), "\\N"), ("name", None, "note"), ("'", 1e-300, "漢 \t|"), ('"', 5e300, ",,"), ("", None, "")]
    made = spark.createDataFrame(rows + rows[:1], schema)
    for sep in (",", "|", "\t"):
        path = str(tmp_path / f"files{ord(sep)}")
        write_quoted(made.repartition(4), path, sep)
        assert rows_of(read_quoted(spark, path, schema, sep)) == rows_of(made)
    broken = spark.createDataFrame([("two\nlines", 1.0, "a\n\n")], schema)
    write_quoted(broken, str(tmp_path / "lines"))
    assert rows_of(read_quoted(spark, str(tmp_path / "lines"), schema, line_breaks=True)) == rows_of(broken)
    with pytest.raises(Exception, match="(?i)header"):
        read_quoted(spark, path, columns("note string, n double, name string"), sep).collect()


def test_exported_csv_keeps_nuls_apart_from_nulls(spark, tmp_path):
    schema = columns("a string, n int")
    made = spark.createDataFrame([("\0", 1), ("\0\0", None), (None, 3), ("", 4), ("\0x", 5), ("x\0", 6)], schema)
    write_csv(made, str(tmp_path / "csv"))
    assert rows_of(read_csv(spark, str(tmp_path / "csv"), schema)) == rows_of(made)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_loading_twice_leaves_the_same_quotes(spark, data_root, tmp_path, folder):
    expected = quotes.read_quotes(spark, f"{data_root}/{folder}")
    write_quoted(expected.repartition(3), str(tmp_path / "files"), ";")
    for _ in range(2):
        loaded = quotes.load_delimited(spark, str(tmp_path / "files"), "loading_" + folder.replace(".", "_"), sep=";", location=str(tmp_path / "database"))
        assert loaded.schema == expected.schema and rows_of(loaded) == rows_of(expected)


def test_one_year_is_read_from_its_folder_alone(spark, data_root, tmp_path):
    source = quotes.read_quotes(spark, f"{data_root}/odd")
    found = []
    for bucket in ("2022", "2023", "2024", "other"):
        rows = quotes.read_year_job(spark, f"{data_root}/odd", bucket=bucket, output_dir=str(tmp_path / bucket))
        for file in (tmp_path / bucket).rglob("*.parquet"):
            if f"bucket={bucket}" not in str(file):
                file.write_text("damaged")  # made-up damage: reading must not notice
        assert rows.count() and all(f"bucket={bucket}/" in name for name in rows.inputFiles())
        found += rows_of(rows.drop("bucket"))
    assert sorted(found, key=repr) == rows_of(source)
    assert quotes.read_year_job(spark, f"{data_root}/odd", years=(1999,), bucket="1999").isEmpty()
    with pytest.raises(ValueError):
        quotes.read_year_job(spark, f"{data_root}/odd", bucket="2019")


def test_callers_ask_in_sql(spark, data_root):
    tables = f"{data_root}/odd"
    spark.range(3).createOrReplaceTempView("meal_menu")
    report = reviews.ask_reviews_job(spark, tables)
    menu, rated = reviews.read_menu(spark, tables), reviews.read_reviews(spark, tables)
    assert report.agg(F.sum("meals"), F.sum("reviews")).first() == (menu.count(), rated.join(menu, "meal_id", "left_semi").count())
    own = reviews.ask_reviews_job(spark, tables, "SELECT count(*) AS n FROM meal_reviews WHERE meal_id NOT IN (SELECT meal_id FROM meal_menu)")
    assert own.first().n == reviews.unknown_meals(rated, menu).count()
    assert spark.table("meal_menu").count() == 3 and not spark.catalog.tableExists("meal_reviews")
    spark.catalog.dropTempView("meal_menu")
    with pytest.raises(Exception, match="no_such_column"):
        query(spark, "SELECT no_such_column FROM made_up", {"made_up": menu})
    assert not spark.catalog.tableExists("made_up")


def test_common_users_do_not_depend_on_the_order_of_sets(spark):
    rows = "user int, item int, rating double"
    one = spark.createDataFrame([(1, 1, 1.0), (1, 1, 2.0), (2, 5, 1.0), (4, 1, 1.0)], rows)
    other = spark.createDataFrame([(1, 3, 1.0), (1, 3, 1.0), (1, 4, None), (3, 1, 1.0), (4, 9, 2.0)], rows)
    assert rows_of(reviews.common_users(one, other)) == [(1, 2), (4, 1)]
    assert rows_of(reviews.common_users(other, one)) == [(1, 1), (4, 1)]
    assert reviews.common_users(one, other.limit(0)).isEmpty()


def test_lines_and_tables_come_back_as_written(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a,b"), (2, ""), (3, None)], "id int, name string")
    files.write_lines(rows, f"{tmp_path}/lines", sep=";")
    assert sorted(row.value for row in files.read_lines(spark, f"{tmp_path}/lines").collect()) == ["1;a,b", "2;", "3;"]
    spark.sql("DROP TABLE IF EXISTS saved_names")
    for _ in range(2):  # a second save replaces the first
        catalog.save_table(rows, "saved_names")
    assert sorted(map(tuple, spark.table("saved_names").collect())) == [(1, "a,b"), (2, ""), (3, None)]
