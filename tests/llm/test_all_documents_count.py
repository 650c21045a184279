"""What classifiers learn comes from all documents, not from a few of them."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import language, personal_data
from tessera.llm.sampling import held_out


def test_personal_data_in_few_of_many_documents_is_learned(spark):
    # made-up texts: only documents whose hashed ids come late hold any personal data
    late = F.xxhash64("doc_id") > (1 << 62)
    number = F.concat(F.lit("555-"), 1000 + F.pmod("doc_id", F.lit(9000)))
    text = F.when(F.pmod("doc_id", F.lit(2)) == 0, F.concat(F.lit("please call +1 (212) "), number, F.lit(" soon")))
    text = text.otherwise(F.concat(F.lit("order 7"), 10**11 + F.col("doc_id"), F.lit(" has left")))
    documents = spark.range(40_000).select(F.col("id").alias("doc_id")).withColumn("text", F.when(late, text).otherwise("nothing here"))
    assert "phone" in personal_data.fit(documents).thresholds


def test_language_centroids_are_means_of_all_documents(spark):
    texts = {"en": ["the cat sat on the mat", "rain fell over the old roof", "who would buy such a thing"], "de": ["der hund lag vor der alten tür", "wir gehen heute nicht in die stadt"]}
    rows = [(n, f"{texts[lang][n % len(texts[lang])]} {n % 7 * 'x'}", lang) for n, lang in enumerate(["en", "de", "en"] * 40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(documents, per_language=1, clusters=1)

    known = documents.where(~held_out()).collect()
    counts = np.vstack(list(language.trigram_counts(pa.array([row.text for row in known]))))
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    assert model.idf == pytest.approx(idf, abs=1e-5)
    vectors = np.log1p(counts) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for lang, centroid in zip(model.languages, model.centroids.T):
        mean = vectors[[row.lang == lang for row in known]].mean(0)
        assert centroid == pytest.approx(mean / np.linalg.norm(mean), abs=1e-4)
