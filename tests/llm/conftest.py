"""Rows that every operator must take: nulls, empty and very long texts, ties, repeats and clashing column names."""

import pytest


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Made-up documents with awkward values in every column."""
    plain = "the cat sat on the mat and the dog lay by the door while rain fell on the old roof "
    rows = [
        (1, plain * 3, "en", "a", 5), (2, plain * 3, "en", "a", 5), (2, plain * 3, "en", "a", 5), (3, None, "en", "a", None), (4, "", None, "b", 0),
        (5, " \n\t ", "en", None, 3), (None, "words without an id " * 8, "en", "b", None), (6, "?! 12 #", None, None, 7), (7, "ß É 漢字 \U0001f600 x", "de", "b", 9),
        (8, "long " * 200_000, "en", "c", 1_000_000), (9, "z" * 300_000, "en", "c", 300_000), (10, "x", "fr", "a", 1),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    extra = "*, 1 AS score, 'x' AS accepted, 2 AS tokens, 3 AS node, 4 AS pass, 5 AS region, 'h' AS host"
    return spark.createDataFrame(rows, schema).selectExpr(*extra.split(", "))
