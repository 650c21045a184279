"""Frequent item sets and association rules over shopping baskets (FP-growth)."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import columns
from tessera.sources.files import read_table


def read_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The basket table (``basket_id``, raw ``line``) with its declared schema."""
    return read_table(spark, tables_dir, "basket_lines", columns("basket_id bigint, line string"))


def basket_items(baskets: DataFrame) -> DataFrame:
    """Distinct non-empty blank-separated items per basket (empty baskets kept)."""
    words = F.filter(F.split(F.col("line"), " ", -1), lambda w: w != "")
    return baskets.select("basket_id", F.array_distinct(F.coalesce(words, F.array().cast("array<string>"))).alias("items"))


def fit_fp_growth(baskets: DataFrame, min_support: float = 0.2, min_confidence: float = 0.8) -> FPGrowthModel:
    """FP-growth over all baskets; a set is frequent when at least ``ceil(min_support * N)`` baskets hold it."""
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(basket_items(baskets))


def frequent_itemsets(model: FPGrowthModel) -> DataFrame:
    """Frequent item sets with their basket counts; items sorted by code point."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def rules(model: FPGrowthModel, min_confidence: float = 0.8) -> DataFrame:
    """Rules with a one-item consequent: (antecedent, consequent, confidence)."""
    return (model.associationRules.where(F.col("confidence") >= min_confidence)
                 .select(F.array_sort("antecedent").alias("antecedent"),
                         F.col("consequent")[0].alias("consequent"), "confidence"))


def itemsets_job(spark: SparkSession, tables_dir: str, min_support: float = 0.2) -> DataFrame:
    """Item sets held by at least ``min_support`` of all baskets, with their counts."""
    return frequent_itemsets(fit_fp_growth(read_baskets(spark, tables_dir), min_support))


def rules_job(spark: SparkSession, tables_dir: str, min_support: float = 0.2, min_confidence: float = 0.8) -> DataFrame:
    """Association rules with a single-item consequent and at least ``min_confidence``."""
    return rules(fit_fp_growth(read_baskets(spark, tables_dir), min_support, min_confidence), min_confidence)


def offers(baskets: DataFrame, found: DataFrame) -> DataFrame:
    """Items that rules suggest to each basket and that it does not hold, at their highest ``confidence``.

    ``baskets`` has ``basket_id`` and distinct ``items``.  A basket meets only the rules whose first item it holds.
    """
    held = baskets.select("basket_id", "items", F.explode("items").alias("_first"))
    suited = held.join(found.withColumn("_first", F.col("antecedent")[0]), "_first").where(
        (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("consequent")))
    return suited.groupBy("basket_id", F.col("consequent").alias("item")).agg(F.max("confidence").alias("confidence"))


def offers_job(spark: SparkSession, tables_dir: str, min_support: float = 0.2, min_confidence: float = 0.8) -> DataFrame:
    """Items that the association rules suggest to each basket and that it does not hold yet."""
    baskets = read_baskets(spark, tables_dir)
    return offers(basket_items(baskets), rules(fit_fp_growth(baskets, min_support, min_confidence), min_confidence))
