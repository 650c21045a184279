"""Visits, basket offers, price panels, forecasts and compared recommenders on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import patterns, quotes, weblog


def test_thirty_idle_minutes_continue_a_visit(spark):
    minutes = [("u", 0, "a"), ("u", 30, None), ("u", 30, "c"), ("u", 61, "d"), ("u", 24 * 60, "e"), ("u", 24 * 60, "e"), (None, 5, "x"), ("v", 59, "y"), ("v", 89, "z")]
    hits = spark.createDataFrame([(user, minute * 60_000, url) for user, minute, url in minutes], "userid string, time_stamp long, visiturl string")
    found = sorted((row.userid, row.visit_no, row.start_ms // 60_000, row.end_ms // 60_000, row.hits, row.entry_url, row.exit_url) for row in weblog.visits(hits).collect())
    assert found == [("u", 1, 0, 30, 3, "a", "c"), ("u", 2, 61, 61, 1, "d", "d"), ("u", 3, 1440, 1440, 2, "e", "e"), ("v", 1, 59, 89, 2, "y", "z")]
    pauses = [hits.select(F.lit("w").alias("userid"), (F.col("time_stamp") * 0 + at).alias("time_stamp"), "visiturl").limit(1) for at in (0, 1_800_000, 3_600_001)]
    assert sorted(row.hits for row in weblog.visits(pauses[0].union(pauses[1]).union(pauses[2])).collect()) == [1, 2]


def test_panel_carries_prices_over_days_without_a_quote(spark):
    rows = [("s", f"2024-01-0{day}", close) for day, close in ((1, 10.0), (2, 0.0), (4, 12.0), (4, 12.0))] + [("t", f"2024-01-0{day}", None) for day in (3, 4)]
    panel = quotes.daily_panel(spark.createDataFrame(rows, "symbol string, trade_date string, close double"))
    assert [(row.symbol, row.trade_date.day, row.quoted, row.close) for row in sorted(panel.collect())] == [
        ("s", 1, True, 10.0), ("s", 2, False, 10.0), ("s", 3, False, 10.0), ("s", 4, True, 12.0), ("t", 3, False, None), ("t", 4, False, None)]


def test_equal_errors_favour_the_shorter_window(spark):
    rows = [("flat", f"d{day:02d}", 5.0) for day in range(22)] + [("short", f"d{day:02d}", 5.0) for day in range(20)] + [("flat", "d99", 0.0), ("flat", "d98", None)]
    found = quotes.forecast_backtest(spark.createDataFrame(rows, "symbol string, trade_date string, open double")).collect()
    assert sorted(map(tuple, found)) == [("flat", 5, 2, 0.0, True), ("flat", 10, 2, 0.0, False), ("flat", 20, 2, 0.0, False)]


def test_offers_equal_a_plain_search(spark, data_root):
    tables = f"{data_root}/sf0.001"
    baskets = {row.basket_id: set((row.line or "").split(" ")) - {""} for row in patterns.read_baskets(spark, tables).collect()}
    found = [(set(row.antecedent), row.consequent, row.confidence) for row in patterns.rules_job(spark, tables).collect()]
    expected = {}
    for basket, items in baskets.items():
        for antecedent, consequent, confidence in found:
            if antecedent <= items and consequent not in items:
                expected[basket, consequent] = max(confidence, expected.get((basket, consequent), 0))
    assert {(row.basket_id, row.item): row.confidence for row in patterns.offers_job(spark, tables).collect()} == expected
    made = spark.createDataFrame([(1, ["a", "b"]), (2, ["a"]), (3, ["a", "b", "c"]), (4, [])], "basket_id long, items array<string>")
    rules = spark.createDataFrame([(["a", "b"], "c", 0.9), (["b"], "c", 0.8), (["a"], "b", 0.85)], "antecedent array<string>, consequent string, confidence double")
    assert sorted(map(tuple, patterns.offers(made, rules).collect())) == [(1, "c", 0.9), (2, "b", 0.85)]
