"""Learned jobs checked by their properties: brute force, planted signal, exact round trips."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from tessera.plans import classify, patterns


def test_fp_growth_matches_brute_force(spark):
    random.seed(3)
    # made-up baskets, including empty and blank-only lines
    items = ["milk", "bread", "tea", "jam", "Milk"]
    lines = ["", "  ", "milk  bread", " tea jam jam ", "milk bread tea", "bread"]
    lines += [" ".join(random.choice(items) for _ in range(random.randint(0, 5))) for _ in range(60)]
    baskets = spark.createDataFrame(list(enumerate(lines)), "basket_id bigint, line string")
    model = patterns.fit_fp_growth(baskets, 0.2, 0.6)
    got = {tuple(r["items"]): r["freq"] for r in patterns.frequent_itemsets(model).collect()}

    sets = [set(w for w in line.split(" ") if w) for line in lines]
    need = math.ceil(0.2 * len(lines))
    expected = {}
    for size in range(1, len(items) + 1):
        for combo in itertools.combinations(sorted(items), size):
            freq = sum(1 for s in sets if set(combo) <= s)
            if freq >= need:
                expected[combo] = freq
    assert got == expected

    rules = {(tuple(r.antecedent), r.consequent): r.confidence for r in patterns.rules(model, 0.6).collect()}
    want = {}
    for combo, freq in expected.items():
        for y in combo:
            x = tuple(i for i in combo if i != y)
            if x and freq / expected[x] >= 0.6:
                want[(x, y)] = freq / expected[x]
    assert rules.keys() == want.keys()
    for key, conf in want.items():
        assert rules[key] == pytest.approx(conf)


@pytest.fixture(scope="module")
def planted_ratings(spark):
    # made-up ratings with two taste groups: users 0-19 like items 0-9, users 20-39 like items 10-19
    rng = random.Random(7)
    rows = []
    for u in range(40):
        for i in range(20):
            if rng.random() < 0.6:
                liked = (u < 20) == (i < 10)
                rows.append((u, i, 5.0 if liked else 1.0))
    return spark.createDataFrame(rows, "user int, item int, rating double")


def _factor_scores(model):
    users = {r.id: r.features for r in model.userFactors.collect()}
    items = {r.id: r.features for r in model.itemFactors.collect()}
    return {(u, i): sum(x * y for x, y in zip(fu, fi)) for u, fu in users.items() for i, fi in items.items()}


def test_naive_bayes_beats_majority_class(spark):
    # made-up count points: the label decides which features are large
    rng = random.Random(5)
    rows = []
    for pid in range(600):
        label = pid % 3
        feats = [rng.randint(0, 2) + (6 if j % 3 == label else 0) for j in range(8)]
        rows.append((pid, f"{label}," + " ".join(map(str, feats))))
    rows += [(9001, "1,1 2 3"), (9002, "x,1 2 3 4 5 6 7 8"), (9003, "2,1 2 3 4 5 6 7 -8")]
    points = spark.createDataFrame(rows, classify.POINTS_SCHEMA)
    valid, bad = classify.parse_count_points(points)
    assert sorted(r.point_id for r in bad.collect()) == [9001, 9002, 9003]
    train, test = classify.split_by_key(valid, "point_id", 0.6, 11)
    assert 0.3 < test.count() / valid.count() < 0.5
    model = classify.NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train)
    acc = model.transform(test).agg(classify.accuracy(model.transform(test))).first()[0]
    assert acc > 0.9


def test_clean_points_and_threshold_metrics(spark):
    # made-up points: an all-zero line, fractions, a non-numeric field
    pts = spark.createDataFrame([(1, "0,0,0"), (2, "1,2.5,-0.5"), (3, "0,0.5,0"), (4, "1,a,2"), (5, "0,-1,1")],
                                classify.POINTS_SCHEMA)
    cleaned, bad = classify.clean_points(pts)
    assert {r.point_id: r.line for r in cleaned.collect()} == {2: "1,2,0", 3: "0,0,0"}
    assert [r.point_id for r in bad.collect()] == [4]
    scored = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0), (0.0, 0.0)],
                                   "prediction double, label double")
    rows = {r.threshold: r for r in classify.by_threshold(scored).collect()}
    assert rows[1.0].precision == pytest.approx(0.5) and rows[1.0].recall == pytest.approx(0.5)
    assert rows[0.0].recall == pytest.approx(1.0) and rows[0.0].precision == pytest.approx(0.4)
    assert rows[0.0].f1 == pytest.approx(2 * 0.4 / 1.4)
