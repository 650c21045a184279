"""Laws that the learned and approximate jobs must satisfy on real tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.plans import classify, weblog
from tessera.plans.recommend import RecommenderPipeline


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_naive_bayes_split_and_accuracy(spark, tables):
    row = classify.naive_bayes_job(spark, tables).first()
    valid, _ = classify.parse_count_points(classify.read_points(spark, tables, "nb_points"))
    n = valid.count()
    assert row.train_rows + row.test_rows == n
    assert 0.36 <= row.test_rows / n <= 0.44
    majority = valid.groupBy("label").count().agg(F.max("count")).first()[0] / n
    assert row.accuracy > majority


def test_logistic_threshold_rows(spark, tables):
    rows = {r.threshold: r for r in classify.logistic_job(spark, tables).collect()}
    assert 1 <= len(rows) <= 2
    if 0.0 in rows:
        assert rows[0.0].recall == pytest.approx(1.0)


def test_approximate_distinct_users_within_ten_percent(spark, tables):
    hits = weblog.read_hits(spark, tables)
    est = {r.day: (r.visitors_est, r.hits) for r in weblog.approx_distinct_users(hits).collect()}
    exact = {r.day: (r.v, r.n) for r in hits.groupBy(weblog.hit_day().alias("day"))
             .agg(F.count_distinct("userid").alias("v"), F.count(F.lit(1)).alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, (v, n) in exact.items():
        assert abs(est[day][0] - v) <= 0.1 * v and est[day][1] == n


def test_hit_quantiles_are_held_values_near_their_rank(spark, tables):
    hits = weblog.read_hits(spark, tables)
    per_user = sorted(r.c for r in hits.where("userid IS NOT NULL").groupBy("userid").count()
                      .withColumnRenamed("count", "c").collect())
    rows = sorted(weblog.user_hits_quantiles(hits).collect(), key=lambda r: r.q)
    n = len(per_user)
    assert [r.hits_q for r in rows] == sorted(r.hits_q for r in rows)
    for r in rows:
        lo, hi = max(0, math.floor((r.q - 0.01) * n) - 1), min(n - 1, math.ceil((r.q + 0.01) * n))
        assert r.hits_q in per_user[lo:hi + 1]
