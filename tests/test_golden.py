"""Small worked cases for the unusual semantics, on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from tessera.plans import quotes, recommend, reviews, viewlog
from tessera.plans.recommend import item_candidates, item_similarity, macro_at_k, micro_at_k, serve, \
    user_candidates, user_similarity

# a small made-up rating set with hand-computed answers
RATINGS = [(1, "A", 5.0), (1, "B", 3.0), (1, "C", 4.0), (2, "A", 4.0), (2, "B", 2.0), (3, "B", 4.0), (3, "D", 2.0)]
CODE = {"A": 0, "B": 1, "C": 2, "D": 3}
NAME = {v: k for k, v in CODE.items()}


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame([(u, CODE[i], r) for u, i, r in RATINGS], "user int, item int, rating double")


def _sims(df):
    return {(NAME.get(r.src, r.src), NAME.get(r.dst, r.dst)): r.sim for r in df.collect()}


def _lists(df, decode=True):
    out = {}
    for r in df.orderBy("user", "pos").collect():
        out.setdefault(r.user, []).append(NAME[r.item] if decode else r.item)
    return {u: " ".join(v) for u, v in out.items()}


def test_item_similarity_is_min_over_mean_sum(train):
    sims = _sims(item_similarity(train))
    assert sims[("A", "B")] == pytest.approx(2 / 3)
    assert sims[("A", "C")] == pytest.approx(8 / 17)
    assert sims[("B", "C")] == pytest.approx(3 / 7)
    assert sims[("B", "D")] == pytest.approx(2 / 5)
    assert sims[("B", "A")] == sims[("A", "B")]
    assert len(sims) == 8


def test_user_similarity(train):
    sims = {(r.src, r.dst): r.sim for r in user_similarity(train).collect()}
    assert sims[(1, 2)] == pytest.approx(6 / 7)
    assert sims[(1, 3)] == pytest.approx(3 / 7)
    assert sims[(2, 3)] == pytest.approx(1 / 3)
    assert sims[(3, 2)] == sims[(2, 3)]


def test_similarity_counts_every_row_pair(spark):
    # a repeated rating row doubles its pairs
    rows = spark.createDataFrame([(1, 0, 2.0), (1, 0, 2.0), (1, 1, 4.0)], "user int, item int, rating double")
    sims = {(r.src, r.dst): r.sim for r in item_similarity(rows).collect()}
    assert sims[(0, 1)] == pytest.approx((2 + 2) / (2 + 4))


def test_item_and_user_based_lists(train):
    items = _lists(item_candidates(train, item_similarity(train)))
    assert items == {1: "A B A C B C D", 2: "A B C C D", 3: "A C B D"}
    users = _lists(user_candidates(train, user_similarity(train)))
    assert users == {1: "A B B D", 2: "A B C B D", 3: "A B C A B"}


def test_pruned_lists_equal_unpruned(train):
    for n in (1, 2, 3):
        pruned = _lists(item_candidates(train, item_similarity(train), n=n))
        full = _lists(item_candidates(train, item_similarity(train), n=50))
        assert pruned == {u: " ".join(v.split()[:n]) for u, v in full.items()}
        pruned_u = _lists(user_candidates(train, user_similarity(train), n=n))
        full_u = _lists(user_candidates(train, user_similarity(train), n=50))
        assert pruned_u == {u: " ".join(v.split()[:n]) for u, v in full_u.items()}


def test_serving_removes_one_occurrence_per_rated_row(train):
    lists = item_candidates(train, item_similarity(train))
    assert _lists(serve(lists, train, k=10)) == {1: "A B C D", 2: "C C D", 3: "A C"}


def test_macro_and_micro_evaluation(spark, train):
    lists = item_candidates(train, item_similarity(train))
    test = spark.createDataFrame([(1, CODE["D"], 1.0), (2, CODE["C"], 1.0), (2, CODE["D"], 1.0), (3, CODE["A"], 1.0)],
                                 "user int, item int, rating double")
    macro = macro_at_k(lists, test, ks=(5,)).first()
    assert (macro.k, macro.users, macro.hits) == (5, 3, 3)
    assert macro.recall == pytest.approx(66.66667, abs=1e-4)
    assert macro.precision == pytest.approx(21.66667, abs=1e-4)
    micro = micro_at_k(lists, train, test, ks=(5,)).first()
    assert micro.recall == pytest.approx(75.0)
    assert micro.precision == pytest.approx(20.0)
    assert micro.f1 == pytest.approx(31.5789, abs=1e-4)


def test_micro_f1_is_null_without_hits(spark, train):
    lists = item_candidates(train, item_similarity(train))
    test = spark.createDataFrame([(1, 99, 1.0)], "user int, item int, rating double")
    row = micro_at_k(lists, train, test, ks=(5,)).first()
    assert row.recall == 0 and row.precision == 0 and row.f1 is None


def test_item_mean_error(spark, train):
    validation = spark.createDataFrame([(3, CODE["A"], 5.0), (1, 9, 3.0)], "user int, item int, rating double")
    row = recommend.item_mean_error(train, validation).first()
    assert row.pairs == 1 and row.mse == pytest.approx(0.25) and row.rmse == pytest.approx(0.5)


def test_time_split_of_twenty_rows(spark):
    rows = spark.createDataFrame([(i, i, 1.0, i) for i in range(1, 21)], "user int, item int, rating double, time bigint")
    parts = {}
    for r in reviews.time_split(rows).collect():
        parts.setdefault(r.part, []).append(r.user)
    assert sorted(parts["train"]) == list(range(1, 16))
    assert sorted(parts["validation"]) == [16, 17]
    assert sorted(parts["test"]) == list(range(16, 21))
    disjoint = [r.user for r in reviews.time_split(rows, disjoint=True).where("part = 'test'").collect()]
    assert sorted(disjoint) == [18, 19, 20]


def test_keep_latest_keeps_tied_rows(spark):
    raw = spark.createDataFrame([("u", "m", 1.0, "x", 1), ("u", "m", 2.0, "y", 2), ("u", "m", 3.0, "z", 2),
                                 ("v", "m", None, None, None)], reviews.REVIEWS_SCHEMA)
    kept = sorted(r.rating for r in reviews.keep_latest(raw).collect())
    assert kept == [2.0, 3.0]


def test_dictionary_codes_in_string_order(spark):
    ids = spark.createDataFrame([("U2",), ("U10",), ("U1",), ("U2",)], "user_id string")
    codes = {r.user_id: r.code for r in reviews.dictionary(ids, "user_id").collect()}
    assert codes == {"U1": 0, "U10": 1, "U2": 2}


def test_meal_lists_keep_repeats_in_order(spark):
    raw = spark.createDataFrame([("u", "M2", 1.0, "", 1), ("u", "M10", 1.0, "", 2), ("u", "M2", 3.0, "", 3)],
                                reviews.REVIEWS_SCHEMA)
    row = reviews.meal_lists(raw).first()
    assert row.meals == ["M10", "M2", "M2"] and row.n == 3


def _quotes(spark, closes, opens=None):
    rows = []
    for i, c in enumerate(closes):
        o = opens[i] if opens else c
        rows.append(("S", f"2020-01-{i + 1:02d}", float(o), None, None if c is None else float(c), None, None, None,
                     None, None, None, None, None, None, None, None, 0))
    return spark.createDataFrame(rows, quotes.QUOTES_SCHEMA)


def test_pct_change_drops_zero_closes_first(spark):
    got = [r.pct_change for r in quotes.pct_change(_quotes(spark, [10, 0, 12, 9])).orderBy("trade_date").collect()]
    assert got == [pytest.approx(0.2), pytest.approx(-0.25)]


def test_moving_average_excludes_current_row(spark):
    q = _quotes(spark, list(range(1, 13)), opens=list(range(1, 13)))
    got = [(r.forecast, r.actual) for r in quotes.sma_forecast(q, "open", 10).orderBy("trade_date").collect()]
    assert got == [(5.5, 11.0), (6.5, 12.0)]


def test_missing_days_inside_each_range(spark):
    rows = [("A", "2020-01-01"), ("A", "2020-01-02"), ("A", "2020-01-03"), ("A", "2020-01-06"),
            ("B", "2020-01-02"), ("B", "2020-01-06"), ("B", "2020-01-06")]
    full = [(s, d, 1.0, None, 1.0) + (None,) * 11 + (0,) for s, d in rows]
    q = spark.createDataFrame(full, quotes.QUOTES_SCHEMA)
    got = sorted((r.symbol, str(r.trade_date)) for r in quotes.missing_days(q).collect())
    assert got == [("B", "2020-01-03")]


@pytest.mark.parametrize("time_text,label", [
    ("06:00:00", "late_night"), ("06:30:59", "late_night"), ("06:31:00", "morning"), ("11:30:00", "morning"),
    ("11:31:00", "noon"), ("13:59:00", "noon"), ("14:00:00", "afternoon"), ("17:59:00", "afternoon"),
    ("18:00:00", "dusk"), ("19:30:00", "dusk"), ("19:31:00", "evening"), ("05:59:00", "evening"),
    ("23:10:00", "evening"), ("   08:00:00", "morning")])
def test_day_parts_as_written(spark, time_text, label):
    views = spark.createDataFrame([("1", "c", "/p", "u", time_text, "2026-01-01")], ",".join(
        f"{c} string" for c in viewlog.VIEW_FIELDS))
    assert viewlog.daypart_counts(views).first().daypart == label


def test_day_parts_skip_malformed_times(spark):
    views = spark.createDataFrame([("1", "c", "/p", "u", t, "d") for t in ("8:xx:00", "0800", "")],
                                  ",".join(f"{c} string" for c in viewlog.VIEW_FIELDS))
    assert viewlog.daypart_counts(views).count() == 0


def test_days_are_utc_whatever_the_session_zone(spark):
    from tessera.plans import weblog
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 2023-11-15 00:30:00 UTC is still 2023-11-14 in Los Angeles
        row = spark.createDataFrame([(1700008200000, 1700008200)], "ms bigint, s bigint").select(
            weblog.hit_day("ms").alias("d1"), reviews.review_date("s").alias("d2")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(row.d1) == str(row.d2) == "2023-11-15"


def test_strict_serving_and_distinct_lists(train):
    lists = item_candidates(train, item_similarity(train))
    assert _lists(serve(lists, train, k=10, strict=True)) == {1: "D", 2: "C C D", 3: "A C"}
    distinct = _lists(item_candidates(train, item_similarity(train), distinct=True))
    assert distinct == {1: "A B C D", 2: "A B C D", 3: "A C B D"}
    for n in (1, 2, 3):
        pruned = _lists(item_candidates(train, item_similarity(train), n=n, distinct=True))
        assert pruned == {u: " ".join(v.split()[:n]) for u, v in distinct.items()}
