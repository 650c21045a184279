"""Differences between sources against DuckDB, also when many terms share a digest."""

import random

import pytest

from comparison import duck, normalise, rows_of
from tessera.llm import source_divergence


def expected(connection):
    return sorted((tuple(normalise(value) for value in row) for row in connection.sql(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_whole_table_equals_sql(spark, data_root, folder):
    found = source_divergence.divergence_job(spark, f"{data_root}/{folder}")
    assert dict(found.dtypes) == {"lang": "string", "source": "string", "part": "string", "item": "string", "value": "bigint", "rank": "int"}
    assert rows_of(found) == expected(duck(f"{data_root}/{folder}"))


@pytest.mark.parametrize("bits", [3, 6, 64])
def test_shared_digests_are_split(spark, tmp_path, bits):
    rng = random.Random(5)
    words = ["Été", "漢字", "été", "naïve", "ZEBRA", *(f"w{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(90))]
    rows = [(n, rng.choice(["en", "fr", None]), rng.choice("abc") if n else "without words", " 1,".join(rng.choices(words, range(1, 96), k=12)) if n else None) for n in range(700)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    documents.write.parquet(f"{tmp_path}/documents")
    connection = duck(str(tmp_path))
    connection.execute(f"CREATE VIEW documents AS SELECT * FROM '{tmp_path}/documents/*.parquet'")
    assert rows_of(source_divergence.divergence(documents, digest_bits=bits)) == expected(connection)


def test_odd_rows(odd_documents):
    assert source_divergence.divergence(odd_documents.limit(0)).isEmpty()
    found = source_divergence.divergence(odd_documents, least_documents=3)
    assert found.where("part = 'term'").isEmpty()  # all frequent terms are those of one source
    pairs = found.where("part = 'pair'").groupBy("lang").count().collect()
    assert {row.lang: row["count"] for row in pairs} == {"en": 12, "": 2}
