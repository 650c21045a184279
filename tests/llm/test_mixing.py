"""Mixes of sources on small made-up rows."""

from tessera.llm import mixing


def test_sources_that_stay_as_found_keep_every_document(spark):
    sizes = {"a": 1, "b": 48}  # in floating point, a 49th of 49 words is less than one
    rows = [(f"{source}{n}", source, "word") for source, size in sizes.items() for n in range(size)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id string, source string, text string"), entropy_share=0.0)
    assert {row.source: row["count"] for row in mixed.groupBy("source").count().collect()} == sizes
