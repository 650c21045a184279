"""Toxicity by logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

Features are the distinct words, neighbouring pairs and pairs with one word between them of a text, hashed.  Every
feature has its own learning rate, and L1 keeps most weights at exactly zero, so the model that is sent to the tasks
is a short list.  FTRL goes through its texts one by one, so it runs as one task over a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm import textblocks
from tessera.llm.sampling import held_out, training_texts
from tessera.session import table_path

BITS = 20
SAMPLE_PER_LABEL = 6000
PASSES = 5
THRESHOLD = 0.7


@dataclass(frozen=True)
class Ftrl:
    """Learning rate ``alpha / (beta + root of summed squares)`` per feature, and the two penalties."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0


@dataclass
class ToxicityModel:
    """The non-zero weights by feature (sorted), and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(block: textblocks.Block) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of a block's texts, with repeats, and the text of each.

    Leading and trailing ASCII punctuation is no part of a word here, so ``clown,`` is ``clown``.
    """
    found = textblocks.runs(_IN_WORD[block.data], block.offsets)
    hashes = textblocks.range_hashes(block.data, found.starts, found.ends)
    text = np.repeat(np.arange(block.rows), np.diff(found.firsts))
    parts, owners = [hashes], [text]
    for gap, salt in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = text[:-gap] == text[gap:] if len(text) > gap else np.zeros(0, bool)
        pair = hashes[: len(same)] * np.uint64(salt) + hashes[gap : gap + len(same)]
        parts.append(textblocks.mix(pair[same]))
        owners.append(text[: len(same)][same])
    return np.concatenate(parts) >> np.uint64(64 - BITS), np.concatenate(owners)


_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), ord("'"), *range(0x80, 0x100)]] = True


def learn(texts: pa.Array, labels: np.ndarray, settings: Ftrl, passes: int) -> tuple[np.ndarray, float]:
    """Weights of all features and the bias after going over the texts in order ``passes`` times."""
    rows = []
    for block in textblocks.blocks(texts):
        codes, owner = text_features(block)
        codes, firsts = textblocks.distinct(codes, owner, block.rows)
        rows += [codes[firsts[row] : firsts[row + 1]].astype(np.int64) for row in range(block.rows)]
    bias = 1 << BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(0, np.abs(z[at]) - np.where(at == bias, 0, settings.l1))
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    for _ in range(passes):
        for codes, label in zip(rows, labels):
            at = np.append(codes, bias)
            w = weights(at)
            gradient = _sigmoid(w.sum()) - label
            step = (np.sqrt(n[at] + gradient * gradient) - np.sqrt(n[at])) / settings.alpha
            z[at] += gradient - step * w
            n[at] += gradient * gradient
    found = weights(np.arange(bias + 1))
    return found[:bias], float(found[bias])


def _sigmoid(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def fit(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, settings: Ftrl = Ftrl(), passes: int = PASSES) -> ToxicityModel:
    """Learn ``toxic`` from at most ``per_label`` documents of each label, never from held-out ones.

    Without labelled texts every score is 0.5.
    """

    def weights(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["order", "doc_id"])
        found, bias = learn(pa.array(sample["text"], pa.string()), sample["toxic"].to_numpy(float), settings, passes)
        kept = np.flatnonzero(found)
        return pd.DataFrame({"features": [kept], "weights": [found[kept]], "bias": [bias]})

    sample = training_texts(documents, labels, "toxic", per_label).withColumn("order", F.xxhash64("doc_id", F.lit("order")))
    found = sample.groupBy().applyInPandas(weights, "features array<long>, weights array<double>, bias double").first()
    if found is None:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return ToxicityModel(np.array(found.features, np.int64), np.array(found.weights), found.bias)


def score(text: str | Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that a text is toxic; a null or empty text gets the one of the bias alone."""

    @arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << BITS)
        table[model.features] = model.weights
        out = [np.zeros(0)]
        for block in textblocks.blocks(texts):
            codes, owner = text_features(block)
            used = table[codes.astype(np.int64)] != 0
            codes, firsts = textblocks.distinct(codes[used], owner[used], block.rows)
            sums = np.concatenate([[0.0], np.cumsum(table[codes.astype(np.int64)])])
            out.append(_sigmoid(sums[firsts[1:]] - sums[firsts[:-1]] + model.bias))
        return pa.array(np.concatenate(out))

    return probability(text)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    model = fit(documents, spark.read.parquet(table_path(tables_dir, "labels")))
    scored = documents.select("doc_id", held_out().alias("held_out"), score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
