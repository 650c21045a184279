"""Labelled points: parsing with quarantine, cleaning, naive Bayes and logistic
regression with threshold metrics.

Splits are drawn from a seeded hash of the point id rather than from row
order, so a split is the same however the input is partitioned and when a
lost task is recomputed.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import DECIMAL_TEXT
from tessera.operators.cumulative import running_totals
from tessera.schemas import columns
from tessera.session import run_dir
from tessera.sources.files import read_checked, read_table, write_checked

POINTS_SCHEMA = columns("point_id bigint, line string")
_NON_NEGATIVE = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
TRAIN_SHARE_NB = 0.6


def read_points(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A labelled-point table (``point_id``, raw ``line``) with its declared schema."""
    return read_table(spark, tables_dir, name, POINTS_SCHEMA)


def hash_fraction(key: str, seed: int) -> Column:
    """A deterministic pseudo-random number in [0, 1) per key value."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) / F.lit(1_000_000.0)


def split_by_key(df: DataFrame, key: str, train_share: float, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Pseudo-random (train, test) split decided per key value."""
    u = hash_fraction(key, seed)
    return df.where(u < train_share), df.where(u >= train_share)


def accuracy(predictions: DataFrame, prediction: str = "prediction", label: str = "label") -> Column:
    """Share of rows whose prediction equals the label."""
    return F.avg((F.col(prediction) == F.col(label)).cast("double"))


# --- naive Bayes on count points --------------------------------------------------------

CHECKED_COUNT_SCHEMA = columns("point_id bigint, line string, _ok boolean, label double, values array<double>")


def count_points_checked(points: DataFrame, n_features: int = 8) -> DataFrame:
    """Every line with ``_ok`` and, for valid lines, ``label`` and feature ``values``."""
    staged = points.select("point_id", "line", F.substring_index("line", ",", 1).alias("_label"),
                           F.split(F.expr("substring(line, instr(line, ',') + 1)"), " ", -1).alias("_fields"))
    label_text, fields = F.col("_label"), F.col("_fields")
    ok = F.coalesce((F.instr("line", ",") > 0) & label_text.rlike(_NON_NEGATIVE) & (F.size(fields) == n_features)
                    & F.forall(fields, lambda x: x.rlike(_NON_NEGATIVE)), F.lit(False))
    checked = staged.withColumn("_ok", ok)
    return checked.select("point_id", "line", "_ok",
                          F.when(F.col("_ok"), label_text.try_cast("double")).alias("label"),
                          F.when(F.col("_ok"), F.transform(fields, lambda x: x.try_cast("double"))).alias("values"))


def parse_count_points(points: DataFrame, n_features: int = 8) -> tuple[DataFrame, DataFrame]:
    """``label,f1 f2 ... fn`` lines with exactly ``n`` blank-separated non-negative numbers.

    Returns (valid points with ``label`` and ``features``, quarantined lines).
    """
    checked = count_points_checked(points, n_features)
    valid = checked.where("_ok").select("point_id", "label", array_to_vector("values").alias("features"))
    return valid, checked.where(~F.col("_ok")).select("point_id", "line")


def naive_bayes_job(spark: SparkSession, tables_dir: str, seed: int = 11, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes on a 60/40 split: train rows, test rows and test accuracy."""
    out = run_dir(spark, "nb_train_evaluate")
    checked = count_points_checked(read_points(spark, tables_dir, "nb_points"))
    write_checked(checked, F.col("_ok"), f"{out}/points")
    points = (read_checked(spark, f"{out}/points", CHECKED_COUNT_SCHEMA)
              .select("point_id", "label", array_to_vector("values").alias("features")))
    train, test = split_by_key(points, "point_id", TRAIN_SHARE_NB, seed)
    model = NaiveBayes(smoothing=smoothing, modelType="multinomial").fit(train)
    scored = model.transform(test)
    u = hash_fraction("point_id", seed)
    counts = points.agg(F.count_if(u < TRAIN_SHARE_NB).alias("train_rows"),
                        F.count_if(u >= TRAIN_SHARE_NB).alias("test_rows"))
    return counts.crossJoin(scored.agg(accuracy(scored).alias("accuracy")))


# --- logistic regression on cleaned points ----------------------------------------------

def clean_points_checked(points: DataFrame) -> DataFrame:
    """Every line with ``_ok``; valid lines cleaned, those summing to 0 dropped.

    A line is split at commas into numbers, the label first; a non-numeric
    field makes it invalid (kept as written, for quarantine).  Valid lines
    whose numbers sum to 0 before truncation are dropped; the others are
    truncated toward zero and joined by commas.  Numbers beyond 20 whole
    digits are summed as doubles and truncated as text.
    """
    staged = points.withColumn("_fields", F.split("line", ",", -1))
    fields = F.col("_fields")
    staged = staged.withColumn("_ok", F.coalesce(F.forall(fields, lambda x: x.rlike(DECIMAL_TEXT)), F.lit(False)))
    as_decimals = F.transform(fields, lambda x: x.try_cast("decimal(38,18)"))
    staged = staged.withColumn("_nums", F.when(F.col("_ok"), as_decimals))
    nums = F.col("_nums")
    total = F.aggregate(nums, F.lit(0).cast("decimal(38,18)"), lambda acc, x: F.try_add(acc, x).try_cast("decimal(38,18)"))
    rough = F.aggregate(F.when(F.col("_ok"), fields), F.lit(0.0), lambda acc, x: acc + x.try_cast("double"))
    whole = F.concat_ws(",", F.transform(fields, lambda x: F.coalesce(
        x.try_cast("decimal(38,18)").try_cast("bigint").cast("string"), F.regexp_replace(F.trim(x), r"\..*$", ""))))
    return (staged.where(~F.col("_ok") | F.coalesce(total != 0, rough != 0, F.lit(True)))
                  .select("point_id", F.when(F.col("_ok"), whole).otherwise(F.col("line")).alias("line"), "_ok"))


def clean_points(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop points whose values (label included) sum to 0, then truncate values toward zero.

    Returns (cleaned ``point_id, line``, quarantined lines with a non-numeric field).
    """
    checked = clean_points_checked(points)
    return (checked.where("_ok").select("point_id", "line"),
            checked.where(~F.col("_ok")).select("point_id", "line"))


LR_CLEAN_SQL = """
WITH f AS (SELECT point_id, string_split(line, ',') AS xs FROM lr_points
           WHERE list_bool_and(list_transform(string_split(line, ','),
                 lambda x: regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')))),
n AS (SELECT point_id, list_transform(xs, lambda x: CAST(x AS DECIMAL(38,12))) AS v FROM f)
SELECT point_id, array_to_string(list_transform(v, lambda x: CAST(CAST(trunc(x) AS BIGINT) AS VARCHAR)), ',') AS line
FROM n WHERE list_sum(v) <> 0
"""


def lr_points_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean labelled points and write the cleaned lines as one text output."""
    out = run_dir(spark, "lr_points_clean")
    checked = clean_points_checked(read_points(spark, tables_dir, "lr_points"))
    write_checked(checked, F.col("_ok"), f"{out}/points")
    written = read_checked(spark, f"{out}/points", columns("point_id bigint, line string, _ok boolean")).drop("_ok")
    written.select("line").write.mode("overwrite").text(f"{out}/lines")
    return written


def to_labeled(cleaned: DataFrame) -> DataFrame:
    """``label,f1,f2,...`` lines to ``label`` and a dense ``features`` vector."""
    nums = F.transform(F.split("line", ",", -1), lambda x: x.cast("double"))
    features = array_to_vector(F.slice(nums, 2, F.size(nums)))
    return cleaned.select("point_id", nums[0].alias("label"), features.alias("features"))


def by_threshold(scored: DataFrame, score: str = "prediction", label: str = "label") -> DataFrame:
    """Precision, recall and F1 of calling positive every row with ``score >= t``, per distinct ``t``.

    Scores are grouped first; the cumulative counts from the highest score
    down come from range-partitioned running totals.
    """
    groups = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum((F.col(label) == 1).cast("long")).alias("_pos"))
    positives = groups.agg(F.sum("_pos").alias("_all_pos"))
    cum = running_totals(groups, [F.col("threshold").desc()], ["_n", "_pos"])
    p = F.col("cum__pos") / F.col("cum__n")
    r = F.try_divide(F.col("cum__pos"), F.col("_all_pos"))
    return (cum.crossJoin(F.broadcast(positives))
               .select(F.col("threshold").cast("double"), p.alias("precision"), r.cast("double").alias("recall"))
               .withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                        2 * F.col("precision") * F.col("recall")
                                        / (F.col("precision") + F.col("recall")))))


def logistic_job(spark: SparkSession, tables_dir: str, seed: int = 11, threshold: float = 0.5) -> DataFrame:
    """Binary logistic regression without intercept or penalty on an 80/20 split.

    The fitted model is saved and reloaded; the reloaded model scores the
    test points with hard 0/1 predictions, then metrics per threshold.
    """
    out = run_dir(spark, "logistic_train_evaluate")
    cleaned, _ = clean_points(read_points(spark, tables_dir, "lr_points"))
    cleaned.write.mode("overwrite").parquet(f"{out}/cleaned")
    points = to_labeled(spark.read.schema(POINTS_SCHEMA).parquet(f"{out}/cleaned"))
    train, test = split_by_key(points, "point_id", 0.8, seed)
    model = LogisticRegression(fitIntercept=False, regParam=0.0, elasticNetParam=0.0, maxIter=100,
                               family="binomial", threshold=threshold).fit(train)
    model.write().overwrite().save(f"{out}/model")
    reloaded = LogisticRegressionModel.load(f"{out}/model")
    return by_threshold(reloaded.transform(test), "prediction", "label")
