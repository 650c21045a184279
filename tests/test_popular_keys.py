"""A key with very many rows is joined with itself by many tasks, with the same pairs."""

from __future__ import annotations

from pyspark.sql import functions as F

from comparison import rows_of
from tessera.operators.joins import self_pairs
from tessera.operators.ranking import top_n_per_group
from tessera.plans import recommend


def test_pairs_do_not_depend_on_the_size_of_parts(spark):
    rows = [(key, node, float(n)) for key, size in ((1, 40), (2, 1), (None, 3), (3, 7)) for n in range(2) for node in range(size)]
    made = spark.createDataFrame(rows, "k int, node int, v double")
    expected = sorted((ka, *sorted([(a, va), (b, vb)])) for ka, a, va in rows for kb, b, vb in rows if ka is not None and ka == kb and a < b)
    for block in (1, 6, 1000):
        found = self_pairs(made, "k", "node", block).collect()
        assert sorted((row.a.k, *sorted([(row.a.node, row.a.v), (row.b.node, row.b.v)])) for row in found) == expected


def test_one_meal_with_many_raters_is_spread(spark):
    # made-up ratings: 3,000 users of one meal
    ratings = spark.range(3000).select(F.lit(1).alias("item"), F.col("id").cast("int").alias("user"), (F.col("id") % 5 + 1.0).alias("rating"))
    per_task = self_pairs(ratings, "item", "user").groupBy(F.spark_partition_id()).count().collect()
    counts = [row["count"] for row in per_task]
    assert sum(counts) == 3000 * 2999 // 2 and len(counts) > 2 and max(counts) < 0.6 * sum(counts)


def test_similarities_stay_the_same(spark):
    ratings = spark.createDataFrame([(u, i, float((u * i) % 5 + 1)) for u in range(12) for i in range(9) if (u + i) % 3], "user int, item int, rating double")
    by_pair = recommend.user_similarity(ratings)
    one = {(row.src, row.dst): row.sim for row in by_pair.collect()}
    users = {u: {i: float((u * i) % 5 + 1) for i in range(9) if (u + i) % 3} for u in range(12)}
    for (a, b), sim in one.items():
        shared = users[a].keys() & users[b].keys()
        means = sum(sum(own.values()) / len(own) for own in (users[a], users[b]))
        assert abs(sim - sum(min(users[a][i], users[b][i]) for i in shared) / means) < 1e-9
    assert rows_of(by_pair.select("src", "dst")) == rows_of(by_pair.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def test_nearest_users_do_not_depend_on_the_size_of_groups(spark, monkeypatch):
    # made-up ratings with many equal similarities
    ratings = spark.createDataFrame([(u, i, float((u * i) % 3 + 1)) for u in range(40) for i in range(9) if (u + i) % 3], "user int, item int, rating double")
    order = [F.col("sim").desc(), "dst"]
    expected = rows_of(top_n_per_group(recommend.user_similarity(ratings), ["src"], order, 3))
    for block, step in ((1_000_000, 1_000_000), (60, 20)):
        monkeypatch.setattr(recommend, "BLOCK_ROWS", block)
        monkeypatch.setattr(recommend, "STEP_PAIRS", step)
        nearest = recommend.user_similarity(ratings, nearest=3)
        assert rows_of(top_n_per_group(nearest, ["src"], order, 3)) == expected


def test_pairs_of_users_are_neither_shuffled_nor_stored(spark, data_root):
    pipe = recommend.RecommenderPipeline(spark, f"{data_root}/sf0.001")
    plan = pipe.user_similarity()._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "Exchange" not in plan.split("FlatMapGroupsInArrow")[0]


def test_candidates_do_not_depend_on_the_raters_per_task(spark, monkeypatch):
    # made-up ratings: everyone rated meal 0
    ratings = spark.createDataFrame([(u, i, float((u * i) % 4 + 1)) for u in range(30) for i in range(8) if not i or (u + i) % 3], "user int, item int, rating double")
    sims = recommend.item_similarity(ratings)
    expected = rows_of(recommend.item_candidates(ratings, sims, n=5))
    monkeypatch.setattr(recommend, "RATERS_PER_TASK", 7)
    assert rows_of(recommend.item_candidates(ratings, sims, n=5)) == expected


def test_only_the_nearest_users_leave_their_task(spark, monkeypatch):
    # made-up ratings with many equal similarities, some given twice
    rows = [(u, i, float((u * i) % 3 + 1)) for u in range(40) for i in range(9) if (u + i) % 3 for _ in range(1 + (u * i) % 5 // 4)]
    ratings = spark.createDataFrame(rows, "user int, item int, rating double")
    expected = rows_of(recommend.user_candidates(ratings, recommend.user_similarity(ratings), n=12))
    for block in (1_000_000, 60):
        monkeypatch.setattr(recommend, "BLOCK_ROWS", block)
        counts = recommend.user_similarity(ratings, nearest=3).groupBy("src").count().collect()
        assert len(counts) == 40 and {row["count"] for row in counts} == {3}
        enough = recommend.user_similarity(ratings, nearest=12, by_rows=True)
        assert enough.count() <= 40 * 3  # everyone has at least 6 rows
        assert rows_of(recommend.user_candidates(ratings, enough, n=12)) == expected


def test_lists_do_not_store_all_pairs_of_meals(spark, data_root):
    pipe = recommend.RecommenderPipeline(spark, f"{data_root}/sf0.001", fresh=["item_based_lists_min1_top50"])
    stored = rows_of(pipe.item_lists())
    assert "item_similarity" not in pipe._cache
    assert stored == rows_of(recommend.item_candidates(pipe.train(), recommend.item_similarity(pipe.train())))
