"""Physical-plan checks: pushdown, pruning, partial limits, and no Python or Cartesian steps."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tessera.plans import quotes, recommend, reviews, viewlog, weblog
from tessera.plans.recommend import RecommenderPipeline


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_filters_and_columns_reach_the_scan(spark, tables):
    plan = plan_of(weblog.top_html(weblog.read_hits(spark, tables)))
    assert "ReadSchema: struct<visiturl:string>" in plan
    assert "StringContains(visiturl,.html)" in plan
    assert "TakeOrderedAndProject" in plan


def test_per_group_limits_run_before_the_shuffle(spark, tables):
    pipe = RecommenderPipeline(spark, tables)
    plan = plan_of(recommend.item_candidates(pipe.train(), pipe.item_similarity()))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_self_join_is_on_pre_counted_rows(spark, tables):
    pipe = RecommenderPipeline(spark, tables)
    plan = plan_of(recommend.item_similarity(pipe.train()))
    assert "CartesianProduct" not in plan
    assert "count(1)" in plan and "Keys [3]" in plan


@pytest.mark.parametrize("build", [
    lambda s, t: weblog.click_histogram(weblog.read_hits(s, t)),
    lambda s, t: weblog.canonical_page_hits(weblog.read_hits(s, t)),
    lambda s, t: weblog.daily_type_trend(weblog.read_hits(s, t)),
    lambda s, t: reviews.keep_latest(reviews.read_reviews(s, t)),
    lambda s, t: reviews.meal_lists(reviews.read_reviews(s, t)),
    lambda s, t: viewlog.daypart_counts(viewlog.valid_views(viewlog.read_view_lines(s, t))),
    lambda s, t: quotes.sma_forecast(quotes.read_quotes(s, t)),
    lambda s, t: quotes.missing_days(quotes.read_quotes(s, t)),
])
def test_no_python_or_cartesian_steps(spark, tables, build):
    plan = plan_of(build(spark, tables))
    for step in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert step not in plan


def test_windows_over_fact_rows_are_partitioned(spark, tables):
    for df in (reviews.keep_latest(reviews.read_reviews(spark, tables)),
               reviews.duplicate_rows(reviews.read_reviews(spark, tables)),
               quotes.pct_change(quotes.read_quotes(spark, tables))):
        plan = plan_of(df)
        assert "Window" in plan and "hashpartitioning" in plan
        assert "SinglePartition" not in plan


def test_hash_split_needs_no_python(spark, tables):
    from tessera.plans import classify
    valid, _ = classify.parse_count_points(classify.read_points(spark, tables, "nb_points"))
    train, _ = classify.split_by_key(valid, "point_id", 0.6, 11)
    assert "Python" not in plan_of(train.select(F.col("label")))
