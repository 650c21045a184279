"""Text quality by a sparse ensemble of rules over text statistics.

Boosted trees are grown over a handful of statistics; every path from a root to a node below it becomes a rule, such
as "more than a tenth of the characters are symbols and few lines are distinct".  A logistic regression with an L1
penalty weighs the rules and drops most.  What remains is compiled into one Spark expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm import textblocks, trees
from tessera.llm.sampling import held_out, training_texts
from tessera.session import table_path

SAMPLE_PER_LABEL = 4000
THRESHOLD = 0.5

STATISTICS = (
    "log_bytes", "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "punctuation_share",
    "accented_share", "newline_share", "symbol_words", "short_words", "distinct_words", "repeated_triples",
)

_CLASSES = {
    "upper_share": range(ord("A"), ord("Z") + 1),
    "digit_share": range(ord("0"), ord("9") + 1),
    "symbol_share": b"#*$%&|<>{}[]\\^~=_@",
    "punctuation_share": b".,;:!?'\"()-",
    "accented_share": range(0x80, 0x100),
    "newline_share": b"\n",
}
_CLASS_OF = np.zeros(256, np.uint8)
for _place, _members in enumerate(_CLASSES.values(), 1):
    _CLASS_OF[list(_members)] = _place
_IS_SYMBOL = np.isin(np.arange(256), [*b"#*$%&|<>!"])


def block_statistics(block: textblocks.Block) -> np.ndarray:
    """The statistics of a block's texts (texts x statistics); ``block`` keeps its capitals.  All are 0 for no words."""
    sizes = np.diff(block.offsets)
    rows = np.arange(block.rows)
    owner = np.repeat(rows, sizes)
    classes = np.bincount(owner * 8 + _CLASS_OF[block.data], minlength=block.rows * 8).reshape(-1, 8)[:, 1 : len(_CLASSES) + 1]
    found = textblocks.words(block)
    counts = np.diff(found.firsts)
    text = np.repeat(rows, counts)
    lengths = found.ends - found.starts
    hashes = textblocks.range_hashes(block.data, found.starts, found.ends)
    triples, triple_text = textblocks.shingle_hashes(hashes, found.firsts, 3)
    several = np.maximum(counts, 1)
    of_words = lambda values: np.bincount(text, values, block.rows) / several
    distinct = lambda values, owners: np.diff(textblocks.distinct(values >> np.uint64(16), owners, block.rows)[1])
    out = np.column_stack([
        np.log1p(sizes), np.log1p(counts), of_words(lengths), classes / np.maximum(sizes, 1)[:, None],
        of_words(_IS_SYMBOL[block.data[found.ends - 1]]) if len(text) else np.zeros(block.rows), of_words(lengths <= 2),
        distinct(hashes, text) / several, 1 - distinct(triples, triple_text) / np.maximum(np.bincount(triple_text, minlength=block.rows), 1),
    ])
    return np.where(counts[:, None] > 0, out, 0.0)


def _all_statistics(texts: pa.Array) -> pa.Array:
    parts = [block_statistics(block) for block in textblocks.blocks(texts, lower=False)]
    flat = np.concatenate(parts).ravel() if parts else np.zeros(0)
    return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(STATISTICS), dtype=np.int32), pa.array(flat))


def statistics(text: str | Column) -> Column:
    """The statistics of every text as an array, in the order of ``STATISTICS``; a null text counts as empty."""
    return arrow_udf(_all_statistics, "array<double>")(text)


@dataclass
class QualityModel:
    """Rules with their weights, and the bias; without rules every score is that of the bias."""

    rules: list[tuple[tuple[trees.Condition, ...], float]] = field(default_factory=list)
    bias: float = 0.0

    def expression(self, values: str | Column) -> Column:
        """The score as a Spark expression over an array of statistics."""
        values = F.col(values) if isinstance(values, str) else values
        total = F.lit(self.bias)
        for conditions, weight in self.rules:
            tests = [values[feature] <= threshold if below else values[feature] > threshold for feature, below, threshold in conditions]
            total = total + F.when(reduce(Column.__and__, tests), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def describe(self) -> list[str]:
        """The rules in words, heaviest first."""
        name = lambda c: f"{STATISTICS[c.feature]} {'<=' if c.below else '>'} {c.threshold:.4g}"
        return [f"{weight:+.3f} if {' and '.join(map(name, rule))}" for rule, weight in sorted(self.rules, key=lambda rule: -abs(rule[1]))]


def paths(ensemble: list[list[trees.Leaf]]) -> list[tuple[trees.Condition, ...]]:
    """The distinct conjunctions on all paths from the roots; a feature bounded twice keeps its tighter bound."""
    found = {}
    for leaf in (leaf for tree in ensemble for leaf in tree):
        for length in range(1, len(leaf.conditions) + 1):
            bounds: dict[tuple[int, bool], float] = {}
            for feature, below, threshold in leaf.conditions[:length]:
                tighter = min if below else max
                bounds[feature, below] = tighter(threshold, bounds.get((feature, below), threshold))
            found[tuple(trees.Condition(*key, bound) for key, bound in sorted(bounds.items()))] = None
    return list(found)


def fit(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learn ``quality`` from at most ``per_label`` documents of each label, never from held-out ones."""
    sample = training_texts(documents, labels, "quality", per_label)
    rows = sample.select(F.col("quality").cast("double").alias("label"), statistics("text").alias("values")).withColumn("features", array_to_vector("values")).persist()
    present = [row.label for row in rows.select("label").distinct().collect()]
    if len(present) < 2:
        rows.unpersist()
        return QualityModel(bias=0.0 if not present else 5.0 * (1 if present[0] else -1))
    rules = paths(trees.leaves(GBTClassifier(maxIter=8, maxDepth=3, seed=7).fit(rows)))

    @arrow_udf("array<double>")
    def met(values: pa.Array) -> pa.Array:
        matrix = np.array(values.to_pylist())
        return pa.array(list(np.column_stack([trees.holds(rule, matrix) for rule in rules]).astype(float)), pa.list_(pa.float64()))

    weighed = rows.select("label", array_to_vector(met("values")).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=0.002, standardization=False).fit(weighed)
    rows.unpersist()
    return QualityModel([(rule, float(weight)) for rule, weight in zip(rules, lasso.coefficients.toArray()) if weight], float(lasso.intercept))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a text is of high quality; a column of that name is replaced."""
    return documents.withColumn("_statistics", statistics("text")).withColumn("score", model.expression("_statistics")).drop("_statistics")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    model = fit(documents, spark.read.parquet(table_path(tables_dir, "labels")))
    scored = score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
