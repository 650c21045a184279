"""Web hit-log reports over ``site_hits``.

Every report is one scan of the hit log with its filter and projection
pushed to Parquet, a partially aggregated group-by, and either a global
top-k (``orderBy().limit()``, k rows per task) or a range-partitioned rank.
Percentages are computed from totals of the same scan, never pasted in.
Reports whose size is bounded by a top-k or a code prefix are written as one
JSON file and read back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.schemas import columns

from tessera.operators.layout import parity_bucket, write_buckets
from tessera.operators.ranking import materialize, rank_all, top_k
from tessera.operators.shares import percent, with_total
from tessera.session import run_dir
from tessera.sources import catalog
from tessera.sources.files import read_csv, read_table, write_csv, write_single_json
from tessera.functions.text import fold_page_number
from tessera.plans.viewlog import daypart

HITS_SCHEMA = columns(
    "ip bigint, area int, ie_proxy string, ie_type string, userid string, clientid string, "
    "time_stamp bigint, time_format string, pagepath string, ymd int, visiturl string, page_type string, "
    "host string, page_title string, page_title_type int, page_title_name string, title_keyword string, "
    "in_port string, in_url string, search_keyword string, source string")


def read_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hit log with its declared 21-column schema."""
    return read_table(spark, tables_dir, "site_hits", HITS_SCHEMA)


def type_prefix(n: int, col: str = "page_type") -> Column:
    """The first ``n`` characters of a page-type code; null stays null."""
    return F.substring(F.col(col), 1, n)


def hit_day(col: str = "time_stamp") -> Column:
    """UTC calendar date of an epoch-millisecond timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(col) / F.lit(86_400_000)).cast("int"))


def _out(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """A fresh folder for this run, under ``output_dir`` when one is given."""
    return run_dir(spark, job, output_dir)


def _share_report(kept: DataFrame, key: Column, key_name: str, digits: int = 4) -> DataFrame:
    """Hits per key with their share of all kept hits."""
    groups = kept.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias("count_num"))
    with_all = with_total(groups, "count_num", "total_num")
    return with_all.withColumn("weights", percent(F.col("count_num"), F.col("total_num"), digits))


# --- share of hits per page-type prefix -------------------------------------------------

def type_share(hits: DataFrame, n: int = 3) -> DataFrame:
    """Hits and percent of all hits per page-type prefix, ranked by hits."""
    report = _share_report(hits, type_prefix(n), "page_type")
    ranked = rank_all(report, [F.col("count_num").desc(), F.col("page_type").asc_nulls_first()])
    return ranked.select("rank", "page_type", "count_num", "weights")


TYPE_SHARE_SQL = """
WITH g AS (SELECT substr(page_type, 1, 3) AS page_type, count(*) AS count_num FROM site_hits GROUP BY 1),
t AS (SELECT sum(count_num) AS total FROM g)
SELECT CAST(row_number() OVER (ORDER BY count_num DESC, page_type ASC NULLS FIRST) AS INTEGER) AS rank,
       page_type, count_num,
       CAST(round(CAST(count_num AS DECIMAL(18,0)) * 100 / CAST(total AS DECIMAL(18,0)), 4) AS DOUBLE) AS weights
FROM g, t
"""


def type_share_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, n: int = 3) -> DataFrame:
    """Share of hits per three-character type, written as one JSON file (replacing earlier output)."""
    out = _out(spark, output_dir, "weblog_type_share")
    return write_single_json(type_share(read_hits(spark, tables_dir), n), f"{out}/type_share")


def section_count(hits: DataFrame, url_part: str = "faguizt", type_part: str = "199", n: int = 7) -> DataFrame:
    """Hits per seven-character type among topic-hub URLs whose type prefix contains ``type_part``."""
    kept = hits.where(F.col("visiturl").contains(url_part) & type_prefix(n).contains(type_part))
    return kept.groupBy(type_prefix(n).alias("page_type")).agg(F.count(F.lit(1)).alias("count_num"))


SECTION_COUNT_SQL = """
SELECT substr(page_type, 1, 7) AS page_type, count(*) AS count_num FROM site_hits
WHERE contains(visiturl, 'faguizt') AND contains(substr(page_type, 1, 7), '199')
GROUP BY 1
"""


def section_count_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      url_part: str = "faguizt", type_part: str = "199") -> DataFrame:
    """Hits per seven-character type among topic-hub URLs, written as one JSON file."""
    out = _out(spark, output_dir, "weblog_section_count")
    return write_single_json(section_count(read_hits(spark, tables_dir), url_part, type_part), f"{out}/section_count")


def subtype_share(hits: DataFrame, parent: str = "101", n: int = 6) -> DataFrame:
    """Within one three-character type, hits and percent per ``n``-character subtype."""
    kept = hits.where(type_prefix(len(parent)) == F.lit(parent))
    report = _share_report(kept, type_prefix(n), "page_type")
    ranked = rank_all(report, [F.col("count_num").desc(), F.col("page_type").asc_nulls_first()])
    return ranked.select("rank", "page_type", "count_num", "weights")


SUBTYPE_SHARE_SQL = """
WITH g AS (SELECT substr(page_type, 1, 6) AS page_type, count(*) AS count_num FROM site_hits
           WHERE substr(page_type, 1, 3) = '101' GROUP BY 1),
t AS (SELECT sum(count_num) AS total FROM g)
SELECT CAST(row_number() OVER (ORDER BY count_num DESC, page_type ASC NULLS FIRST) AS INTEGER) AS rank,
       page_type, count_num,
       CAST(round(CAST(count_num AS DECIMAL(18,0)) * 100 / CAST(total AS DECIMAL(18,0)), 4) AS DOUBLE) AS weights
FROM g, t
"""


def subtype_share_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      parent: str = "101", n: int = 6) -> DataFrame:
    """Hits and percent per subtype within one type, written as one JSON file."""
    out = _out(spark, output_dir, "weblog_subtype_share")
    return write_single_json(subtype_share(read_hits(spark, tables_dir), parent, n), f"{out}/subtype_share")


def query_url_share(hits: DataFrame, n: int = 7) -> DataFrame:
    """Among URLs with a query string (``?``), hits and percent per type prefix."""
    kept = hits.where(F.col("visiturl").contains("?"))
    report = _share_report(kept, type_prefix(n), "page_type")
    ranked = rank_all(report, [F.col("weights").desc(), F.col("page_type").asc_nulls_first()])
    return ranked.select("rank", "page_type", "count_num", "total_num", "weights")


QUERY_URL_SHARE_SQL = """
WITH g AS (SELECT substr(page_type, 1, 7) AS page_type, count(*) AS count_num FROM site_hits
           WHERE contains(visiturl, '?') GROUP BY 1),
t AS (SELECT sum(count_num) AS total_num FROM g),
w AS (SELECT page_type, count_num, total_num,
       CAST(round(CAST(count_num AS DECIMAL(18,0)) * 100 / CAST(total_num AS DECIMAL(18,0)), 4) AS DOUBLE) AS weights
      FROM g, t)
SELECT CAST(row_number() OVER (ORDER BY weights DESC, page_type ASC NULLS FIRST) AS INTEGER) AS rank,
       page_type, count_num, total_num, weights
FROM w
"""


def query_url_share_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, n: int = 7) -> DataFrame:
    """Hits and percent per type among query-string URLs, written as one JSON file."""
    out = _out(spark, output_dir, "weblog_query_url_share")
    return write_single_json(query_url_share(read_hits(spark, tables_dir), n), f"{out}/query_url_share")


def title_share(hits: DataFrame, page_type: str = "1999001", k: int = 5) -> DataFrame:
    """Top titles among query-string URLs of one type, with their percent of those hits."""
    kept = hits.where(F.col("visiturl").contains("?") & (type_prefix(len(page_type)) == F.lit(page_type)))
    report = _share_report(kept, F.col("page_title"), "page_title")
    ranked = top_k(report, [F.col("count_num").desc(), F.col("page_title").asc_nulls_first()], k)
    return ranked.select("rank", "page_title", "count_num", "weights")


TITLE_SHARE_SQL = """
WITH g AS (SELECT page_title, count(*) AS count_num FROM site_hits
           WHERE contains(visiturl, '?') AND substr(page_type, 1, 7) = '1999001' GROUP BY 1),
t AS (SELECT sum(count_num) AS total FROM g),
r AS (SELECT CAST(row_number() OVER (ORDER BY count_num DESC, page_title ASC NULLS FIRST) AS INTEGER) AS rank,
       page_title, count_num,
       CAST(round(CAST(count_num AS DECIMAL(18,0)) * 100 / CAST(total AS DECIMAL(18,0)), 4) AS DOUBLE) AS weights
      FROM g, t)
SELECT * FROM r WHERE rank <= 5
"""


def title_share_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    page_type: str = "1999001", k: int = 5) -> DataFrame:
    """Top titles among query-string URLs of one type, written as one JSON file."""
    out = _out(spark, output_dir, "weblog_title_share")
    return write_single_json(title_share(read_hits(spark, tables_dir), page_type, k), f"{out}/title_share")


def non_html_types(hits: DataFrame, k: int = 6, n: int = 3) -> DataFrame:
    """Type prefixes with most hits on URLs that do not end in ``.html`` (case-sensitive)."""
    kept = hits.where(F.col("visiturl").isNotNull() & ~F.col("visiturl").endswith(".html"))
    groups = kept.groupBy(type_prefix(n).alias("page_type")).agg(F.count(F.lit(1)).alias("count_num"))
    ranked = top_k(groups, [F.col("count_num").desc(), F.col("page_type").asc_nulls_first()], k)
    return ranked.select("rank", "page_type", "count_num")


NON_HTML_TYPES_SQL = """
WITH g AS (SELECT substr(page_type, 1, 3) AS page_type, count(*) AS count_num FROM site_hits
           WHERE visiturl IS NOT NULL AND NOT ends_with(visiturl, '.html') GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY count_num DESC, page_type ASC NULLS FIRST) AS INTEGER) AS rank,
             page_type, count_num FROM g)
SELECT * FROM r WHERE rank <= 6
"""


def non_html_types_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 6) -> DataFrame:
    """Type prefixes with most hits on non-``.html`` URLs, written as one JSON file."""
    out = _out(spark, output_dir, "weblog_non_html_types")
    return write_single_json(non_html_types(read_hits(spark, tables_dir), k), f"{out}/non_html_types")


# --- visitor distributions --------------------------------------------------------------

def click_histogram(hits: DataFrame, k: int = 7) -> DataFrame:
    """Per hits-per-visitor value: visitors, percent of visitors, percent of hits.

    The per-visitor count is partially aggregated before its shuffle, so a
    crawler holding a large share of rows costs one partial sum per task.
    """
    per_user = (hits.where(F.col("userid").isNotNull())
                    .groupBy("userid").agg(F.count(F.lit(1)).alias("clicks")))
    hist = materialize(per_user.groupBy(F.col("clicks").alias("click_num"))
                              .agg(F.count(F.lit(1)).alias("user_count")))
    totals = hist.agg(F.sum("user_count").alias("_users"),
                      F.sum(F.col("user_count") * F.col("click_num")).alias("_hits"))
    report = (hist.crossJoin(F.broadcast(totals))
                  .withColumn("user_pct", percent(F.col("user_count"), F.col("_users"), 2))
                  .withColumn("hit_pct", percent(F.col("user_count") * F.col("click_num"), F.col("_hits"), 2)))
    ranked = top_k(report, [F.col("user_count").desc(), F.col("click_num").asc()], k)
    return ranked.select("rank", "click_num", "user_count", "user_pct", "hit_pct")


CLICK_HISTOGRAM_SQL = """
WITH u AS (SELECT userid, count(*) AS clicks FROM site_hits WHERE userid IS NOT NULL GROUP BY 1),
h AS (SELECT clicks AS click_num, count(*) AS user_count FROM u GROUP BY 1),
t AS (SELECT sum(user_count) AS users, sum(user_count * click_num) AS hits FROM h),
r AS (SELECT CAST(row_number() OVER (ORDER BY user_count DESC, click_num ASC) AS INTEGER) AS rank,
             click_num, user_count,
             CAST(round(CAST(user_count AS DECIMAL(18,0)) * 100 / CAST(users AS DECIMAL(18,0)), 2) AS DOUBLE) AS user_pct,
             CAST(round(CAST(user_count * click_num AS DECIMAL(18,0)) * 100 / CAST(hits AS DECIMAL(18,0)), 2) AS DOUBLE) AS hit_pct
      FROM h, t)
SELECT * FROM r WHERE rank <= 7
"""


def click_histogram_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 7) -> DataFrame:
    """Distribution of hits per visitor, written as one JSON file."""
    out = _out(spark, output_dir, "weblog_click_histogram")
    return write_single_json(click_histogram(read_hits(spark, tables_dir), k), f"{out}/click_histogram")


def single_visits(hits: DataFrame, *carry: str) -> DataFrame:
    """The one row of each visitor with exactly one hit.

    The visitor's only row travels through the per-visitor aggregate
    (``min`` over a single row), so no join back to the log is needed.
    """
    aggs = [F.count(F.lit(1)).alias("_hits")] + [F.min(c).alias(c) for c in carry]
    return (hits.where(F.col("userid").isNotNull())
                .groupBy("userid").agg(*aggs)
                .where(F.col("_hits") == 1)
                .drop("_hits"))


def single_visit_types(hits: DataFrame, k: int = 5, n: int = 7) -> DataFrame:
    """For one-hit visitors: hits and percent per type prefix, top k."""
    singles = single_visits(hits.select("userid", type_prefix(n).alias("page_type")), "page_type")
    report = _share_report(singles, F.col("page_type"), "page_type")
    ranked = top_k(report, [F.col("count_num").desc(), F.col("page_type").asc_nulls_first()], k)
    return ranked.select("rank", "page_type", "count_num", "weights")


SINGLE_VISIT_TYPES_SQL = """
WITH s AS (SELECT userid, min(substr(page_type, 1, 7)) AS page_type FROM site_hits
           WHERE userid IS NOT NULL GROUP BY userid HAVING count(*) = 1),
g AS (SELECT page_type, count(*) AS count_num FROM s GROUP BY 1),
t AS (SELECT sum(count_num) AS total FROM g),
r AS (SELECT CAST(row_number() OVER (ORDER BY count_num DESC, page_type ASC NULLS FIRST) AS INTEGER) AS rank,
             page_type, count_num,
             CAST(round(CAST(count_num AS DECIMAL(18,0)) * 100 / CAST(total AS DECIMAL(18,0)), 4) AS DOUBLE) AS weights
      FROM g, t)
SELECT * FROM r WHERE rank <= 5
"""


def single_visit_types_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 5) -> DataFrame:
    """Type prefixes of one-hit visitors with their percent, written as one JSON file."""
    out = _out(spark, output_dir, "weblog_single_visit_types")
    return write_single_json(single_visit_types(read_hits(spark, tables_dir), k), f"{out}/single_visit_types")


def single_visit_urls(hits: DataFrame, k: int = 7) -> DataFrame:
    """The URLs most visited by one-hit visitors."""
    singles = single_visits(hits.select("userid", "visiturl"), "visiturl")
    groups = singles.groupBy("visiturl").agg(F.count(F.lit(1)).alias("count_num"))
    ranked = top_k(groups, [F.col("count_num").desc(), F.col("visiturl").asc_nulls_first()], k)
    return ranked.select("rank", "visiturl", "count_num")


SINGLE_VISIT_URLS_SQL = """
WITH s AS (SELECT userid, min(visiturl) AS visiturl FROM site_hits
           WHERE userid IS NOT NULL GROUP BY userid HAVING count(*) = 1),
g AS (SELECT visiturl, count(*) AS count_num FROM s GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY count_num DESC, visiturl ASC NULLS FIRST) AS INTEGER) AS rank,
             visiturl, count_num FROM g)
SELECT * FROM r WHERE rank <= 7
"""


def single_visit_urls_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 7) -> DataFrame:
    """URLs most visited by one-hit visitors, written as one JSON file."""
    out = _out(spark, output_dir, "weblog_single_visit_urls")
    return write_single_json(single_visit_urls(read_hits(spark, tables_dir), k), f"{out}/single_visit_urls")


# --- URL reports ------------------------------------------------------------------------

def top_html(hits: DataFrame, k: int = 10) -> DataFrame:
    """The most-hit URLs among URLs containing ``.html`` (case-sensitive)."""
    kept = hits.where(F.col("visiturl").contains(".html"))
    groups = kept.groupBy("visiturl").agg(F.count(F.lit(1)).alias("count_num"))
    ranked = top_k(groups, [F.col("count_num").desc(), F.col("visiturl").asc()], k)
    return ranked.select("rank", "visiturl", "count_num")


TOP_HTML_SQL = """
WITH g AS (SELECT visiturl, count(*) AS count_num FROM site_hits WHERE contains(visiturl, '.html') GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY count_num DESC, visiturl ASC) AS INTEGER) AS rank,
             visiturl, count_num FROM g)
SELECT * FROM r WHERE rank <= 10
"""


def top_html_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 10) -> DataFrame:
    """The most-hit ``.html`` URLs, written as one JSON file."""
    out = _out(spark, output_dir, "weblog_top_html")
    return write_single_json(top_html(read_hits(spark, tables_dir), k), f"{out}/top_html")


# An article and its second to fourth pages; in LIKE, '_' matches any one character.
DEFAULT_PAGE_PATTERNS = (
    "%/info/fangchan/spf/202011142841191.html",
    "%/info/fangchan/spf/202011142841191_2.html",
    "%/info/fangchan/spf/202011142841191_3.html",
    "%/info/fangchan/spf/202011142841191_4.html",
)


def pagination_counts(hits: DataFrame, patterns: Sequence[str] = DEFAULT_PAGE_PATTERNS) -> DataFrame:
    """Hits per SQL ``LIKE`` pattern over ``visiturl``, all patterns in one scan.

    Only ``%`` and ``_`` are special; a backslash stands for itself.
    One conditional count per pattern is evaluated in the same aggregate,
    then the single result row is unpivoted to one row per pattern.
    """
    unique = list(dict.fromkeys(patterns))
    if not unique:
        raise ValueError("at least one pattern is required")
    counts = hits.agg(*[F.count_if(F.col("visiturl").like(p.replace("\\", "\\\\"))).alias(f"p{i}") for i, p in enumerate(unique)])
    pairs = F.array(*[F.struct(F.lit(p).alias("pattern"), F.col(f"p{i}").alias("count_num"))
                      for i, p in enumerate(unique)])
    return counts.select(F.inline(pairs))


def pagination_sql(patterns: Sequence[str] = DEFAULT_PAGE_PATTERNS) -> str:
    """DuckDB SQL computing the same rows as :func:`pagination_counts` for the given patterns."""
    unique = list(dict.fromkeys(patterns))
    values = ", ".join("('" + p.replace("'", "''") + "')" for p in unique)
    return (f"SELECT p.pattern, count(h.visiturl) AS count_num FROM (VALUES {values}) AS p(pattern) "
            "LEFT JOIN site_hits h ON h.visiturl LIKE p.pattern GROUP BY p.pattern")


PAGINATION_COUNTS_SQL = pagination_sql()


def pagination_counts_job(spark: SparkSession, tables_dir: str,
                          patterns: Sequence[str] = DEFAULT_PAGE_PATTERNS) -> DataFrame:
    """Hits per caller-given ``LIKE`` pattern over the visited URL."""
    return pagination_counts(read_hits(spark, tables_dir), patterns)


def canonical_page_hits(hits: DataFrame) -> DataFrame:
    """Hits per article with its ``_2``, ``_3`` ... pages folded into the first page."""
    paths = hits.where(F.col("pagepath").isNotNull()).select(
        "pagepath", fold_page_number(F.col("pagepath")).alias("canonical"))
    # pre-aggregate per distinct path before counting distinct paths per article
    per_path = paths.groupBy("canonical", "pagepath").agg(F.count(F.lit(1)).alias("_n"))
    return per_path.groupBy("canonical").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("_n").alias("count_num"),
        F.coalesce(F.sum(F.when(F.col("pagepath") == F.col("canonical"), F.col("_n"))), F.lit(0)).alias("first_page_hits"))


CANONICAL_PAGE_HITS_SQL = """
WITH p AS (SELECT pagepath, regexp_replace(pagepath, '_[0-9]+(\\.html)\\z', '\\1') AS canonical
           FROM site_hits WHERE pagepath IS NOT NULL)
SELECT canonical, count(DISTINCT pagepath) AS pages, count(*) AS count_num,
       count(*) FILTER (WHERE pagepath = canonical) AS first_page_hits
FROM p GROUP BY canonical
"""


def canonical_page_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per article with its numbered pages folded into the first page."""
    return canonical_page_hits(read_hits(spark, tables_dir))


def daily_type_trend(hits: DataFrame) -> DataFrame:
    """Hits and distinct visitors per day the hit happened and three-character type."""
    return (hits.groupBy(hit_day().alias("day"), type_prefix(3).alias("type3"))
                .agg(F.count(F.lit(1)).alias("count_num"), F.count_distinct("userid").alias("visitors")))


DAILY_TYPE_TREND_SQL = """
SELECT CAST(epoch_ms(time_stamp) AS DATE) AS day, substr(page_type, 1, 3) AS type3,
       count(*) AS count_num, count(DISTINCT userid) AS visitors
FROM site_hits GROUP BY 1, 2
"""


def daily_type_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and distinct visitors per day and three-character type."""
    return daily_type_trend(read_hits(spark, tables_dir))


def approx_distinct_users(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per day (HyperLogLog++) beside the exact hit count."""
    return (hits.groupBy(hit_day().alias("day"))
                .agg(F.approx_count_distinct("userid", rsd).cast("double").alias("visitors_est"),
                     F.count(F.lit(1)).alias("hits")))


def approx_distinct_users_job(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per day beside exact hit counts."""
    return approx_distinct_users(read_hits(spark, tables_dir), rsd)


def user_hits_quantiles(hits: DataFrame, levels: Sequence[float] = (0.5, 0.9, 0.99),
                        accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of hits per visitor; each is a value some visitor holds."""
    per_user = (hits.where(F.col("userid").isNotNull())
                    .groupBy("userid").agg(F.count(F.lit(1)).alias("hits")))
    qs = per_user.agg(F.percentile_approx("hits", list(levels), accuracy).alias("_q"))
    level_arr = F.array(*[F.lit(float(q)) for q in levels])
    return qs.select(F.inline(F.arrays_zip(level_arr.alias("q"), F.col("_q").alias("hits_q")))) \
             .select(F.col("q").cast("double"), F.col("hits_q").cast("bigint"))


def user_hits_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of hits per visitor."""
    return user_hits_quantiles(read_hits(spark, tables_dir))


# --- cleaning, export, layout and catalog -----------------------------------------------

def distinct_rows_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Remove exact repeated rows (all 21 columns, nulls equal) and write the cleaned log."""
    out = _out(spark, output_dir, "weblog_distinct_rows")
    read_hits(spark, tables_dir).distinct().write.mode("overwrite").parquet(f"{out}/site_hits_distinct")
    return spark.read.schema(HITS_SCHEMA).parquet(f"{out}/site_hits_distinct")


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM site_hits"


def export_csv_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the hit log as quoted CSV with a header and read it back with the declared schema."""
    out = _out(spark, output_dir, "weblog_export_csv")
    write_csv(read_hits(spark, tables_dir), f"{out}/site_hits_csv")
    return read_csv(spark, f"{out}/site_hits_csv", HITS_SCHEMA)


EXPORT_CSV_SQL = "SELECT * FROM site_hits"

PARITY_COLUMNS = ["bucket", "ip", "area", "userid", "time_stamp", "visiturl", "page_type"]


def parity_layout_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the hit log in two folders by the parity of the area code, all columns kept."""
    out = _out(spark, output_dir, "weblog_parity_layout")
    hits = read_hits(spark, tables_dir).withColumn("bucket", parity_bucket(F.col("area")))
    write_buckets(hits, "bucket", f"{out}/site_hits_by_parity")
    schema = StructType(HITS_SCHEMA.fields + columns("bucket int").fields)
    return spark.read.schema(schema).parquet(f"{out}/site_hits_by_parity").select(*PARITY_COLUMNS)


PARITY_LAYOUT_SQL = """
SELECT CAST(coalesce(((area % 2) + 2) % 2, 0) AS INTEGER) AS bucket, ip, area, userid, time_stamp, visiturl, page_type
FROM site_hits
"""


def load_table_job(spark: SparkSession, tables_dir: str, database: str = "law", table: str = "law",
                   location: str | None = None) -> DataFrame:
    """Create the web-log database and table, overwrite it from the hit log and read it back."""
    base = location or f"{run_dir(spark, 'weblog_load_table').rsplit('/', 2)[0]}/warehouse/{database}.db"
    catalog.create_database(spark, database, base)
    catalog.create_table(spark, database, table, HITS_SCHEMA, location=f"{base}/{table}")
    catalog.overwrite_table(read_hits(spark, tables_dir), database, table)
    if table not in catalog.list_tables(spark, database):
        raise RuntimeError(f"table {database}.{table} was not created")
    return spark.table(f"`{database}`.`{table}`")


LOAD_TABLE_SQL = "SELECT * FROM site_hits"

DEFAULT_SOURCE_CODES = {"search": 1, "direct": 2, "referral": 3, "social": 4}


def source_codes(hits: DataFrame, mapping: Mapping[str, int] = DEFAULT_SOURCE_CODES) -> DataFrame:
    """Recode the traffic source to a caller-given integer; unmapped and null sources give null."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(int(v)))])
    code = F.try_element_at(lookup, F.col("source")) if mapping else F.lit(None)
    return hits.select("time_stamp", "userid", "source", code.cast("int").alias("source_code"))


SOURCE_CODES_SQL = """
SELECT time_stamp, userid, source,
       CAST(CASE source WHEN 'search' THEN 1 WHEN 'direct' THEN 2 WHEN 'referral' THEN 3 WHEN 'social' THEN 4 END AS INTEGER)
         AS source_code
FROM site_hits
"""


def source_codes_job(spark: SparkSession, tables_dir: str,
                     mapping: Mapping[str, int] = DEFAULT_SOURCE_CODES) -> DataFrame:
    """Every hit's traffic source recoded to a caller-given integer (null when unmapped)."""
    return source_codes(read_hits(spark, tables_dir), mapping)


def hits_by_daypart(hits: DataFrame) -> DataFrame:
    """Hits per part of the day of ``time_format`` (``yyyy-MM-dd HH:mm:ss``), bands as in :func:`daypart`."""
    clock = F.regexp_extract(F.col("time_format"), "^\\S+ ([0-9]{1,2}):([0-9]{1,2})", 0)
    hour = F.regexp_extract(F.col("time_format"), "^\\S+ ([0-9]{1,2}):([0-9]{1,2})", 1).try_cast("int")
    minute = F.regexp_extract(F.col("time_format"), "^\\S+ ([0-9]{1,2}):([0-9]{1,2})", 2).try_cast("int")
    timed = hits.where(clock != "").select(hour.alias("_h"), minute.alias("_m"))
    return timed.groupBy(daypart(F.col("_h"), F.col("_m")).alias("daypart")).agg(F.count(F.lit(1)).alias("hits"))


HITS_BY_DAYPART_SQL = """
WITH t AS (SELECT CAST(regexp_extract(time_format, '^\\S+ ([0-9]{1,2}):([0-9]{1,2})', 1) AS INTEGER) AS h,
                  CAST(regexp_extract(time_format, '^\\S+ ([0-9]{1,2}):([0-9]{1,2})', 2) AS INTEGER) AS m
           FROM site_hits WHERE regexp_extract(time_format, '^\\S+ ([0-9]{1,2}):([0-9]{1,2})', 0) <> '')
SELECT CASE WHEN h = 6 AND m <= 30 THEN 'late_night'
            WHEN (h >= 6 AND h < 11) OR (h = 11 AND m <= 30) THEN 'morning'
            WHEN h >= 11 AND h < 14 THEN 'noon'
            WHEN h >= 14 AND h < 18 THEN 'afternoon'
            WHEN h = 18 OR (h = 19 AND m <= 30) THEN 'dusk'
            ELSE 'evening' END AS daypart, count(*) AS hits
FROM t GROUP BY 1
"""


def hits_by_daypart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per part of the day of the hit log."""
    return hits_by_daypart(read_hits(spark, tables_dir))


# --- visits -----------------------------------------------------------------------------

def _joined_runs(runs: DataFrame, by: Sequence[str], gap_ms: int) -> DataFrame:
    """Number and merge the runs of each ``by`` value that lie no more than ``gap_ms`` apart."""
    order = Window.partitionBy(*by).orderBy("start_ms")
    idle = F.col("start_ms") - F.lag("end_ms").over(order)
    numbered = runs.withColumn("_new", F.when(idle <= gap_ms, 0).otherwise(1)).withColumn(
        "visit_no", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*by, "visit_no").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("hits").alias("hits"),
        F.min("first").alias("first"), F.max("last").alias("last"))


def visits(hits: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Each visitor's hits in visits that are separated by more than ``gap_ms`` without a hit.

    Hits at the same time are ordered by URL, nulls first.  The hits of one hour are joined first, so that a crawler's
    log is spread over many tasks; what is then left of a visitor grows with time, not with hits.
    """
    page = F.struct("time_stamp", "visiturl")
    each = hits.where("userid IS NOT NULL").select(
        "userid", F.floor(F.col("time_stamp") / 3_600_000).alias("_hour"), F.col("time_stamp").alias("start_ms"),
        F.col("time_stamp").alias("end_ms"), F.lit(1).cast("long").alias("hits"), page.alias("first"), page.alias("last"))
    hourly = _joined_runs(each, ["userid", "_hour"], gap_ms).drop("_hour", "visit_no")
    return _joined_runs(hourly, ["userid"], gap_ms).select(
        "userid", "visit_no", "start_ms", "end_ms", "hits", F.col("first.visiturl").alias("entry_url"),
        F.col("last.visiturl").alias("exit_url"))


VISITS_SQL = """
WITH h AS (SELECT userid, time_stamp, visiturl,
                  time_stamp - lag(time_stamp) OVER (PARTITION BY userid ORDER BY time_stamp, visiturl NULLS FIRST) AS idle
           FROM site_hits WHERE userid IS NOT NULL),
v AS (SELECT *, sum(CASE WHEN idle <= 1800000 THEN 0 ELSE 1 END)
                OVER (PARTITION BY userid ORDER BY time_stamp, visiturl NULLS FIRST ROWS UNBOUNDED PRECEDING) AS visit_no FROM h),
p AS (SELECT *, row_number() OVER (PARTITION BY userid, visit_no ORDER BY time_stamp, visiturl NULLS FIRST) AS i,
             count(*) OVER (PARTITION BY userid, visit_no) AS n FROM v)
SELECT userid, CAST(visit_no AS BIGINT) AS visit_no, min(time_stamp) AS start_ms, max(time_stamp) AS end_ms, count(*) AS hits,
       max(visiturl) FILTER (WHERE i = 1) AS entry_url, max(visiturl) FILTER (WHERE i = n) AS exit_url
FROM p GROUP BY 1, 2
"""


def visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of every visitor, ended by more than thirty idle minutes, with their entry and exit pages."""
    return visits(read_hits(spark, tables_dir))
