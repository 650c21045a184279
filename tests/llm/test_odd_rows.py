"""Every operator and every stage takes awkward rows and empty tables, with a defined result."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import decontaminate, host_rules, jaccard_join, language, mixing, personal_data, quality, secrets, toxicity, warc


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(n, n % 2, (n + 1) % 2) for n in range(1, 11)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")


def both(documents):
    return [documents, documents.limit(0)]


def test_language(odd_documents):
    for rows in both(odd_documents):
        found = language.identify(rows, language.fit(rows))
        assert found.count() == rows.count()
        assert {row.lang_pred for row in found.where("doc_id in (3, 4, 5, 6)").collect()} <= {"und"}
        assert found.where("score < 0 or score > 1 or score is null or lang_pred is null").isEmpty()


def test_scores_lie_between_0_and_1(odd_documents, labels):
    for rows in both(odd_documents):
        toxic = rows.select("doc_id", toxicity.score("text", toxicity.fit(rows, labels)).alias("score"))
        good = quality.score(rows, quality.fit(rows, labels))
        for scored in (toxic, good):
            assert scored.count() == rows.count()
            assert scored.where("score is null or score < 0 or score > 1").isEmpty()


def test_spans(odd_documents):
    for rows in both(odd_documents):
        model = personal_data.fit(rows)
        found = rows.select(personal_data.find_column("text", model).alias("personal"), secrets.find_column("text").alias("secret"))
        assert found.count() == rows.count()
        assert found.where("size(personal) + size(secret) > 0").isEmpty()
        assert personal_data.redact(rows, model).exceptAll(rows).isEmpty()


def test_near_duplicates(odd_documents):
    for rows in both(odd_documents):
        found = jaccard_join.near_duplicates(rows)
        assert found.count() == rows.count()
        by_id = {row.doc_id: (row.n_shingles, row.component_id) for row in found.collect()}
        if by_id:
            assert by_id[2][1] == 1 and by_id[3] == (0, 3) and by_id[5] == (0, 5) and by_id[9] == (1, 9) and by_id[None][1] is None
            kept = [row.doc_id for row in jaccard_join.keep_one(rows).collect()]
            assert sorted(kept, key=str) == sorted([1, 3, 4, 5, None, 6, 7, 8, 9, 10], key=str)


def test_benchmark(spark, odd_documents):
    benchmark = spark.createDataFrame([(1, None), (2, ""), (None, "the dog lay by the door while rain fell"), (4, "short")], "item_id long, text string")
    for rows in both(odd_documents):
        left = decontaminate.drop_leaked(rows, benchmark)
        assert left.columns == rows.columns
        assert left.where("doc_id in (1, 2)").isEmpty() and left.count() == max(0, rows.count() - 3)
        assert decontaminate.drop_leaked(rows, benchmark.limit(0)).count() == rows.count()


def test_host_rules(odd_documents):
    for rows in both(odd_documents):
        found = host_rules.judge(rows, "source")
        assert found.count() == rows.count()
        assert found.where("n_words is null or kept is null").isEmpty()


def test_mixing(odd_documents):
    for rows in both(odd_documents):
        mixed = mixing.mix(rows)
        assert mixed.where("pass is null or block_order is null").isEmpty()
        assert set(rows.columns) <= set(mixed.columns)


def test_archive(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (None, "a b\r\nc", "x"), (3, "u", "é" * 100_000), (3, "u", "é" * 100_000), (4, "u", "é" * 100_000)], "page_id long, url string, html string")
    for name, rows in zip("ab", both(pages)):
        run = warc.write(rows, f"{tmp_path}/{name}")
        found = warc.read(spark, f"{tmp_path}/{name}", run)
        assert found.count() == rows.count()
        by_id = {row.page_id: (row.payload_bytes, row.record_type, row.refers_to) for row in found.collect()}
        if by_id:
            assert by_id == {1: (0, "response", None), 2: (0, "revisit", 1), None: (1, "response", None), 3: (200_000, "response", None), 4: (200_000, "revisit", 3)}


def test_stages(spark, odd_documents, tmp_path):
    benchmark = spark.createDataFrame([(1, "no document holds this sentence at all")], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, rows in zip("ab", both(odd_documents)):
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            out = stage(spark, rows, str(tmp_path))
            assert set(rows.columns) <= set(out.columns)
            out.write.parquet(f"{tmp_path}/{name}{number}")
            rows = spark.read.parquet(f"{tmp_path}/{name}{number}")
        assert rows.where(F.col("text").isNull()).isEmpty()
