"""Meal-review profiling, cleaning, dictionary encoding and the time split.

The cleaning pipeline is ``keep_latest -> dictionaries -> encode -> split``.
:class:`ReviewPipeline` persists every stage under one run folder (JSON and
tuple text where the stage's consumers expect them, Parquet for the next
stage), so later stages read written tables instead of re-running lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import registry
from tessera.operators.ranking import materialize, top_k, with_row_index
from tessera.operators.sets import subtract_keep_duplicates
from tessera.schemas import columns
from tessera.session import run_dir, table_path
from tessera.sources.catalog import query
from tessera.sources.files import read_table, write_json, write_tuples

REVIEWS_SCHEMA = columns("user_id string, meal_id string, rating double, review string, review_time bigint")
CLEAN_SCHEMA = columns("user_id string, meal_id string, rating double, review_time bigint")
MENU_SCHEMA = columns("meal_id string, meal_name string, category string, price double, listed_on date")
ENCODED_SCHEMA = columns("user int, item int, rating double, time bigint")
SPLIT_SCHEMA = columns("part string, user int, item int, rating double")
RATING_SCHEMA = columns("user int, item int, rating double")


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw meal reviews with their declared schema."""
    return read_table(spark, tables_dir, "meal_reviews", REVIEWS_SCHEMA)


def read_menu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The meal dimension with its declared schema."""
    return read_table(spark, tables_dir, "meal_menu", MENU_SCHEMA)


def review_date(col: str = "review_time") -> Column:
    """UTC calendar date of an epoch-second time, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(col) / F.lit(86_400)).cast("int"))


# --- profiling --------------------------------------------------------------------------

def profile(reviews: DataFrame) -> DataFrame:
    """One row: rows, distinct users and meals, rating range and time range."""
    return reviews.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("meal_id").alias("meals"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.timestamp_seconds(F.min("review_time")).alias("first_time"),
        F.timestamp_seconds(F.max("review_time")).alias("last_time"))


PROFILE_SQL = """
SELECT count(*) AS records, count(DISTINCT user_id) AS users, count(DISTINCT meal_id) AS meals,
       min(rating) AS min_rating, max(rating) AS max_rating,
       to_timestamp(min(review_time)) AT TIME ZONE 'UTC' AS first_time,
       to_timestamp(max(review_time)) AT TIME ZONE 'UTC' AS last_time
FROM meal_reviews
"""


def profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the raw reviews: rows, users, meals, rating and time ranges."""
    return profile(read_reviews(spark, tables_dir))


def histogram(reviews: DataFrame) -> DataFrame:
    """Rows per rating value; null ratings form one row."""
    return reviews.groupBy("rating").agg(F.count(F.lit(1)).alias("num"))


HISTOGRAM_SQL = "SELECT rating, count(*) AS num FROM meal_reviews GROUP BY rating"


def histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reviews per rating value (null ratings as one row)."""
    return histogram(read_reviews(spark, tables_dir))


def most_active(reviews: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The ``k`` values of ``key`` with most rows, ties by value ascending."""
    counts = reviews.groupBy(key).agg(F.count(F.lit(1)).alias("num"))
    return top_k(counts, [F.col("num").desc(), F.col(key).asc()], k).select("rank", key, "num")


TOP_USERS_SQL = """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY num DESC, user_id) AS INTEGER) AS rank, user_id, num
               FROM (SELECT user_id, count(*) AS num FROM meal_reviews GROUP BY 1)) WHERE rank <= 5
"""
TOP_MEALS_SQL = """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY num DESC, meal_id) AS INTEGER) AS rank, meal_id, num
               FROM (SELECT meal_id, count(*) AS num FROM meal_reviews GROUP BY 1)) WHERE rank <= 5
"""


def top_users_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` users with most raw reviews."""
    return most_active(read_reviews(spark, tables_dir), "user_id", k)


def top_meals_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` meals with most raw reviews."""
    return most_active(read_reviews(spark, tables_dir), "meal_id", k)


def per_day(reviews: DataFrame) -> DataFrame:
    """Reviews per UTC calendar day of their time."""
    return (reviews.where(F.col("review_time").isNotNull())
                   .groupBy(review_date().alias("review_date")).agg(F.count(F.lit(1)).alias("num")))


PER_DAY_SQL = """
SELECT CAST(to_timestamp(review_time) AT TIME ZONE 'UTC' AS DATE) AS review_date, count(*) AS num
FROM meal_reviews WHERE review_time IS NOT NULL GROUP BY 1
"""


def per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reviews per UTC calendar day of their review time."""
    return per_day(read_reviews(spark, tables_dir))


def duplicate_keys(reviews: DataFrame) -> DataFrame:
    """User-meal pairs with more than one row, and how many."""
    return (reviews.groupBy("user_id", "meal_id").agg(F.count(F.lit(1)).alias("num"))
                   .where(F.col("num") > 1))


DUPLICATE_KEYS_SQL = """
SELECT user_id, meal_id, count(*) AS num FROM meal_reviews GROUP BY 1, 2 HAVING count(*) > 1
"""


def duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-meal pairs rated more than once, with how often."""
    return duplicate_keys(read_reviews(spark, tables_dir))


def duplicate_rows(reviews: DataFrame) -> DataFrame:
    """Every row of the pairs rated more than once.

    A window per (user, meal) pair counts the pair's rows in the same
    shuffle that groups them; pairs, not users, are the partition key, so a
    very active user spreads over many tasks.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy("user_id", "meal_id"))
    return (reviews.select("user_id", "meal_id", "rating", "review_time").withColumn("_n", n)
                   .where(F.col("_n") > 1).drop("_n"))


DUPLICATE_ROWS_SQL = """
SELECT user_id, meal_id, rating, review_time FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id, meal_id) AS n FROM meal_reviews) WHERE n > 1
"""


def duplicate_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw review of the user-meal pairs rated more than once."""
    return duplicate_rows(read_reviews(spark, tables_dir))


def returning_reviewers(reviews: DataFrame, first: str = "2026-05", second: str = "2026-06") -> DataFrame:
    """Users with at least one review in each of two calendar months (``yyyy-MM``)."""
    day = review_date()
    month = F.format_string("%04d-%02d", F.year(day), F.month(day))
    return (reviews.where(F.col("review_time").isNotNull())
                   .groupBy("user_id")
                   .agg(F.count_if(month == F.lit(first)).alias("_a"), F.count_if(month == F.lit(second)).alias("_b"))
                   .where((F.col("_a") > 0) & (F.col("_b") > 0))
                   .select("user_id"))


RETURNING_REVIEWERS_SQL = """
SELECT user_id FROM meal_reviews WHERE review_time IS NOT NULL GROUP BY user_id
HAVING count(*) FILTER (WHERE strftime(to_timestamp(review_time) AT TIME ZONE 'UTC', '%Y-%m') = '2026-05') > 0
   AND count(*) FILTER (WHERE strftime(to_timestamp(review_time) AT TIME ZONE 'UTC', '%Y-%m') = '2026-06') > 0
"""


def returning_reviewers_job(spark: SparkSession, tables_dir: str, first: str = "2026-05",
                            second: str = "2026-06") -> DataFrame:
    """Users with reviews in both of two calendar months."""
    return returning_reviewers(read_reviews(spark, tables_dir), first, second)


def meal_lists(reviews: DataFrame) -> DataFrame:
    """Per user, all rated meals in ascending order, repeats kept.

    Rows are first counted per (user, meal), so the per-user shuffle moves
    one entry per distinct meal; the repeats are restored afterwards.
    """
    per_pair = reviews.groupBy("user_id", "meal_id").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    lists = per_pair.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("meal_id", "_n"))).alias("_pairs"))
    meals = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["meal_id"], p["_n"])))
    return lists.select("user_id", meals.alias("meals")).withColumn("n", F.size("meals"))


def meal_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, every rated meal in code-point order, repeats kept."""
    return meal_lists(read_reviews(spark, tables_dir))


# --- menu joins -------------------------------------------------------------------------

def with_menu(reviews: DataFrame, menu: DataFrame) -> DataFrame:
    """Every review with its meal's name and category (null for unknown meals).

    The menu is a dimension; adaptive execution broadcasts it when its
    measured size is small and shuffles both sides otherwise.
    """
    dim = menu.select("meal_id", "meal_name", "category")
    return (reviews.join(dim, "meal_id", "left")
                   .select("user_id", "meal_id", "rating", "review_time", "meal_name", "category"))


WITH_MENU_SQL = """
SELECT r.user_id, r.meal_id, r.rating, r.review_time, m.meal_name, m.category
FROM meal_reviews r LEFT JOIN meal_menu m ON r.meal_id = m.meal_id
"""


def with_menu_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw review with its meal's name and category (null for unknown meals)."""
    return with_menu(read_reviews(spark, tables_dir), read_menu(spark, tables_dir))


def unreviewed(menu: DataFrame, reviews: DataFrame) -> DataFrame:
    """Menu meals that no review mentions.

    Reviews are reduced to their distinct meal ids (partially aggregated)
    before the anti-join, so the join's right side is bounded by the menu.
    """
    seen = reviews.select("meal_id").distinct()
    return menu.join(seen, "meal_id", "left_anti").select("meal_id", "meal_name")


UNREVIEWED_SQL = """
SELECT meal_id, meal_name FROM meal_menu m
WHERE NOT EXISTS (SELECT 1 FROM meal_reviews r WHERE r.meal_id = m.meal_id)
"""


def unreviewed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu meals that no review mentions."""
    return unreviewed(read_menu(spark, tables_dir), read_reviews(spark, tables_dir))


def unknown_meals(reviews: DataFrame, menu: DataFrame) -> DataFrame:
    """Reviews whose meal id is missing from the menu."""
    return (reviews.join(menu.select("meal_id"), "meal_id", "left_anti")
                   .select("user_id", "meal_id", "rating", "review", "review_time"))


UNKNOWN_MEALS_SQL = """
SELECT user_id, meal_id, rating, review, review_time FROM meal_reviews r
WHERE NOT EXISTS (SELECT 1 FROM meal_menu m WHERE m.meal_id = r.meal_id)
"""


def unknown_meals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reviews whose meal is missing from the menu."""
    return unknown_meals(read_reviews(spark, tables_dir), read_menu(spark, tables_dir))


def review_coverage(menu: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per meal known to the menu or the reviews: presence, review count, mean rating."""
    stats = reviews.groupBy("meal_id").agg(F.count(F.lit(1)).alias("_reviews"), F.avg("rating").alias("avg_rating"))
    dim = menu.select("meal_id", "meal_name", F.lit(True).alias("_in_menu"))
    joined = dim.join(stats, "meal_id", "full")
    return joined.select(
        "meal_id",
        F.coalesce(F.col("_in_menu"), F.lit(False)).alias("in_menu"),
        "meal_name",
        F.coalesce(F.col("_reviews"), F.lit(0)).alias("reviews"),
        "avg_rating")


REVIEW_COVERAGE_SQL = """
SELECT coalesce(m.meal_id, s.meal_id) AS meal_id, m.meal_id IS NOT NULL AS in_menu, m.meal_name,
       coalesce(s.reviews, 0) AS reviews, s.avg_rating
FROM meal_menu m FULL JOIN (SELECT meal_id, count(*) AS reviews, avg(rating) AS avg_rating
                            FROM meal_reviews GROUP BY 1) s ON m.meal_id = s.meal_id
"""


def review_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meal known to the menu or the reviews: menu presence, review count, mean rating."""
    return review_coverage(read_menu(spark, tables_dir), read_reviews(spark, tables_dir))


# --- cleaning, dictionaries, encoding and split ---------------------------------------

def keep_latest(reviews: DataFrame) -> DataFrame:
    """Rows at each (user, meal) pair's greatest review time; tied rows all survive."""
    latest = F.max("review_time").over(Window.partitionBy("user_id", "meal_id"))
    return (reviews.where(F.col("review_time").isNotNull())
                   .select("user_id", "meal_id", "rating", "review_time")
                   .withColumn("_latest", latest)
                   .where(F.col("review_time") == F.col("_latest")).drop("_latest"))


KEEP_LATEST_SQL = """
SELECT user_id, meal_id, rating, review_time FROM (
  SELECT *, max(review_time) OVER (PARTITION BY user_id, meal_id) AS latest FROM meal_reviews
  WHERE review_time IS NOT NULL) WHERE review_time = latest
"""


def dictionary(df: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key`` coded 0..n-1 in code-point string order.

    The distinct ids are materialized once, so sizing and numbering them
    read that small table instead of re-deduplicating the input.
    """
    ids = materialize(df.select(key).distinct())
    return with_row_index(ids, [F.col(key).asc()], name="code", start=0).select(
        key, F.col("code").cast("int").alias("code"))


def encode(clean: DataFrame, users: DataFrame, meals: DataFrame) -> DataFrame:
    """Replace ids by dictionary codes; rows with a null rating are dropped."""
    rated = clean.where(F.col("rating").isNotNull())
    return (rated.join(users, "user_id").join(meals, "meal_id")
                 .select(users["code"].alias("user"), meals["code"].alias("item"),
                         F.col("rating"), F.col("review_time").alias("time")))


def time_split(encoded: DataFrame, cuts: tuple[float, float] = (0.8, 0.9), disjoint: bool = False) -> DataFrame:
    """Split by time into train, validation and test at two cut points.

    With 1-based position ``i`` in (time, user, item, rating) order, ``p1 =
    floor(cuts[0] * N)`` and ``p2 = floor(cuts[1] * N)``: train is ``i < p1``,
    validation ``p1 <= i < p2`` and test ``i >= p1`` (``i >= p2`` when
    ``disjoint``), so by default the test set contains the validation set.
    """
    indexed = with_row_index(encoded, ["time", "user", "item", "rating"], name="_i", start=1)
    n = encoded.agg(F.count(F.lit(1)).alias("_n"))
    bounds = n.select(
        F.floor(F.lit(str(cuts[0])).cast("decimal(10,6)") * F.col("_n")).alias("_p1"),
        F.floor(F.lit(str(cuts[1])).cast("decimal(10,6)") * F.col("_n")).alias("_p2"))
    test_from = F.col("_p2") if disjoint else F.col("_p1")
    parts = F.array_compact(F.array(
        F.when(F.col("_i") < F.col("_p1"), F.lit("train")),
        F.when((F.col("_i") >= F.col("_p1")) & (F.col("_i") < F.col("_p2")), F.lit("validation")),
        F.when(F.col("_i") >= test_from, F.lit("test"))))
    # one-row bounds: broadcasting it is size-safe
    return (indexed.crossJoin(F.broadcast(bounds))
                   .select(F.explode(parts).alias("part"), "user", "item", "rating"))


class ReviewPipeline:
    """The cleaning stages over one review table, each persisted once in a new folder under ``root``.

    A stage already written by another job of this application for the same
    input folder is read from there, except the stages named in ``fresh``,
    which this run writes itself (and then offers to later jobs).
    """

    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None,
                 fresh: Sequence[str] = ()):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = run_dir(spark, "stages", root)
        self.version = registry.table_version(spark, table_path(tables_dir, "meal_reviews"))
        self.fresh = set(fresh)
        self._cache: dict[str, DataFrame] = {}
        self._paths: dict[str, str] = {}

    def stage_path(self, name: str) -> str:
        """Folder holding a stage that has been built or found."""
        return self._paths[name]

    def _locate(self, name: str, build) -> str:
        path = None if name in self.fresh else registry.lookup(self.spark, "stage", self.tables_dir, self.version, name)
        if path is None:
            path = f"{self.root}/{name}"
            build(path)
            registry.remember(self.spark, path, "stage", self.tables_dir, self.version, name)
        self._paths[name] = path
        return path

    def _stage(self, name: str, build, schema) -> DataFrame:
        if name not in self._cache:
            path = self._locate(name, build)
            self._cache[name] = self.spark.read.schema(schema).parquet(f"{path}/parquet")
        return self._cache[name]

    def clean(self) -> DataFrame:
        """Latest rows per pair, written as JSON lines (replacing earlier output)."""
        def build(path):
            latest = keep_latest(read_reviews(self.spark, self.tables_dir))
            latest.write.mode("overwrite").parquet(f"{path}/parquet")
            write_json(self.spark.read.schema(CLEAN_SCHEMA).parquet(f"{path}/parquet"), f"{path}/json")
        return self._stage("clean_reviews", build, CLEAN_SCHEMA)

    def users(self) -> DataFrame:
        return self._dictionary("user_id", "user_dictionary")

    def meals(self) -> DataFrame:
        return self._dictionary("meal_id", "meal_dictionary")

    def _dictionary(self, key: str, name: str) -> DataFrame:
        def build(path):
            dictionary(self.clean(), key).write.mode("overwrite").parquet(f"{path}/parquet")
            written = self.spark.read.schema(columns(f"{key} string, code int")).parquet(f"{path}/parquet")
            write_tuples(written, f"{path}/text", [key, "code"])
        return self._stage(name, build, columns(f"{key} string, code int"))

    def encoded(self) -> DataFrame:
        """Encoded ratings, written as ``(user,item,rating,time)`` lines beside both dictionaries."""
        def build(path):
            encode(self.clean(), self.users(), self.meals()).write.mode("overwrite").parquet(f"{path}/parquet")
            write_tuples(self.spark.read.schema(ENCODED_SCHEMA).parquet(f"{path}/parquet"), f"{path}/text",
                         ["user", "item", "rating", "time"])
        return self._stage("encoded_ratings", build, ENCODED_SCHEMA)

    def split(self) -> DataFrame:
        """Train, validation and test rows, each also written as ``(user,item,rating)`` lines."""
        def build(path):
            time_split(self.encoded()).write.mode("overwrite").partitionBy("part").parquet(f"{path}/parquet")
            written = self.spark.read.schema(SPLIT_SCHEMA).parquet(f"{path}/parquet")
            for part in ("train", "validation", "test"):
                write_tuples(written.where(F.col("part") == part), f"{path}/{part}", ["user", "item", "rating"])
        return self._stage("split", build, SPLIT_SCHEMA).select("part", "user", "item", "rating")

    def part(self, name: str) -> DataFrame:
        return self.split().where(F.col("part") == name).select("user", "item", "rating")


def keep_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw reviews to each pair's latest rows and write them as JSON lines."""
    pipe = ReviewPipeline(spark, tables_dir, run_dir(spark, "reviews_keep_latest"), fresh=["clean_reviews"])
    pipe.clean()
    return spark.read.schema(CLEAN_SCHEMA).json(f"{pipe.stage_path('clean_reviews')}/json")


def user_dictionary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of the cleaned reviews coded 0..n-1 in string order, also written as text."""
    return ReviewPipeline(spark, tables_dir, run_dir(spark, "user_dictionary"), fresh=["user_dictionary"]).users()


def meal_dictionary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct meals of the cleaned reviews coded 0..n-1 in string order, also written as text."""
    return ReviewPipeline(spark, tables_dir, run_dir(spark, "meal_dictionary"), fresh=["meal_dictionary"]).meals()


DICTIONARY_SQL = """
WITH c AS ({clean})
SELECT {key}, CAST(row_number() OVER (ORDER BY {key}) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT {key} FROM c)
"""
USER_DICTIONARY_SQL = DICTIONARY_SQL.format(clean=KEEP_LATEST_SQL, key="user_id")
MEAL_DICTIONARY_SQL = DICTIONARY_SQL.format(clean=KEEP_LATEST_SQL, key="meal_id")

ENCODE_SQL = f"""
WITH c AS ({KEEP_LATEST_SQL}),
u AS (SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT user_id FROM c)),
m AS (SELECT meal_id, CAST(row_number() OVER (ORDER BY meal_id) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT meal_id FROM c))
SELECT u.code AS "user", m.code AS item, c.rating, c.review_time AS time
FROM c JOIN u ON c.user_id = u.user_id JOIN m ON c.meal_id = m.meal_id WHERE c.rating IS NOT NULL
"""


def encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned ratings with dictionary codes, written as ``(user,item,rating,time)`` lines."""
    fresh = ["user_dictionary", "meal_dictionary", "encoded_ratings"]
    return ReviewPipeline(spark, tables_dir, run_dir(spark, "reviews_encode"), fresh=fresh).encoded()


def _time_split_sql(test_from: str) -> str:
    return f"""
WITH e AS ({ENCODE_SQL}),
i AS (SELECT *, row_number() OVER (ORDER BY time, "user", item, rating) AS i, count(*) OVER () AS n FROM e),
b AS (SELECT *, CAST(floor(n * 8 / 10) AS BIGINT) AS p1, CAST(floor(n * 9 / 10) AS BIGINT) AS p2 FROM i)
SELECT 'train' AS part, "user", item, rating FROM b WHERE i < p1
UNION ALL SELECT 'validation', "user", item, rating FROM b WHERE i >= p1 AND i < p2
UNION ALL SELECT 'test', "user", item, rating FROM b WHERE i >= {test_from}
"""


TIME_SPLIT_SQL = _time_split_sql("p1")
TIME_SPLIT_DISJOINT_SQL = _time_split_sql("p2")


def time_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, validation and test rows split by time at the 80% and 90% points, written as text."""
    return ReviewPipeline(spark, tables_dir, run_dir(spark, "reviews_time_split"), fresh=["split"]).split()


def time_split_disjoint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time split whose test set starts at the second cut, so it shares no row position with validation."""
    pipe = ReviewPipeline(spark, tables_dir, run_dir(spark, "reviews_time_split_disjoint"))
    return time_split(pipe.encoded(), disjoint=True)



def test_minus_validation(test: DataFrame, validation: DataFrame) -> DataFrame:
    """Test rows equal to no validation row, duplicates otherwise kept."""
    return subtract_keep_duplicates(test, validation, ["user", "item", "rating"])


TEST_MINUS_VALIDATION_SQL = f"""
WITH s AS ({TIME_SPLIT_SQL})
SELECT "user", item, rating FROM s t WHERE part = 'test' AND NOT EXISTS (
  SELECT 1 FROM s v WHERE v.part = 'validation' AND v."user" = t."user" AND v.item = t.item AND v.rating = t.rating)
"""


def test_minus_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows equal to no validation row, duplicates otherwise kept."""
    pipe = ReviewPipeline(spark, tables_dir, run_dir(spark, "test_minus_validation"))
    return test_minus_validation(pipe.part("test"), pipe.part("validation"))


def common_users(train: DataFrame, test: DataFrame) -> DataFrame:
    """Users with rows in both sets, and how many distinct items each has in ``test``.

    Only these can be scored: the recommender has learned from them and there is something to compare with.
    """
    both = train.select("user").intersect(test.select("user"))
    items = test.select("user", "item").distinct().groupBy("user").agg(F.count(F.lit(1)).alias("test_items"))
    return items.join(both, "user", "left_semi")


COMMON_USERS_SQL = f"""
WITH s AS ({TIME_SPLIT_SQL}), d AS ({USER_DICTIONARY_SQL}),
b AS (SELECT "user" FROM s WHERE part = 'train' INTERSECT SELECT "user" FROM s WHERE part = 'test')
SELECT b."user", any_value(d.user_id) AS user_id, count(DISTINCT s.item) AS test_items
FROM b JOIN s ON s."user" = b."user" AND s.part = 'test' JOIN d ON d.code = b."user" GROUP BY 1
"""


def common_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users on whom a recommender can be scored: those with both training and test ratings."""
    pipe = ReviewPipeline(spark, tables_dir, run_dir(spark, "train_test_users"))
    names = pipe.users().select(F.col("code").alias("user"), "user_id")
    return common_users(pipe.part("train"), pipe.part("test")).join(names, "user").select("user", "user_id", "test_items")


# --- questions in SQL ----------------------------------------------------------------------

CATEGORY_REPORT = """
WITH meals AS (SELECT category, count(*) AS meals FROM meal_menu GROUP BY category),
rated AS (SELECT m.category, count(*) AS reviews, count(DISTINCT r.user_id) AS reviewers, avg(r.rating) AS avg_rating
          FROM meal_reviews r JOIN meal_menu m ON r.meal_id = m.meal_id GROUP BY m.category)
SELECT meals.category, meals.meals, coalesce(rated.reviews, 0) AS reviews, coalesce(rated.reviewers, 0) AS reviewers, rated.avg_rating
FROM meals LEFT JOIN rated ON meals.category IS NOT DISTINCT FROM rated.category
"""


def ask_reviews_job(spark: SparkSession, tables_dir: str, text: str = CATEGORY_REPORT) -> DataFrame:
    """The rows of an SQL text about ``meal_reviews`` and ``meal_menu``; by default, a report per menu category."""
    return query(spark, text, {"meal_reviews": read_reviews(spark, tables_dir), "meal_menu": read_menu(spark, tables_dir)})


def activity_filter(rows: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Rows of the ``key`` values having at least ``min_rows`` rows."""
    if min_rows <= 1:
        return rows
    active = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows).select(key)
    return rows.join(active, key, "left_semi")


def ids_in(values: Sequence[str] | None, col: str) -> Column:
    """A filter on a caller-given id list (all rows when none is given)."""
    return F.lit(True) if not values else F.col(col).isin(list(values))


USER_MEAL_LISTS_SQL = """
SELECT user_id, list_sort(list(meal_id)) AS meals, CAST(count(*) AS INTEGER) AS n FROM meal_reviews GROUP BY 1
"""
