"""Raw view-log lines: parsing with quarantine, heavy users, day parts and line search.

A line is split at every comma with trailing empty fields dropped (the
field rule of the classic JVM split); lines with fewer than six fields are
quarantined.  Fields 3 and 4 are the page and the user, 5 and 6 the time and
date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import INTEGER_TEXT
from tessera.functions.text import split_keep_inner, strip_last_segment
from tessera.operators.ranking import materialize, top_k
from tessera.schemas import columns
from tessera.session import run_dir
from tessera.sources.files import read_checked, read_table, write_checked

VIEW_FIELDS = ["view_id", "channel", "page", "user", "view_time", "view_date"]
LINES_SCHEMA = columns("line string, view_id string, channel string, page string, user string, view_time string, "
                       "view_date string, canonical_page string")
PARSED_SCHEMA = columns("view_id string, channel string, page string, user string, view_time string, "
                        "view_date string, canonical_page string")


def read_view_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw view-log lines with their declared schema."""
    return read_table(spark, tables_dir, "view_lines", columns("line string"))


def _fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", split_keep_inner(F.col("line"), ","))


def valid_views(lines: DataFrame, min_fields: int = 6) -> DataFrame:
    """Lines with at least ``min_fields`` fields, as named columns (later fields ignored)."""
    f = _fields(lines).where(F.size("_f") >= min_fields)
    return f.select(*[F.col("_f")[i].alias(name) for i, name in enumerate(VIEW_FIELDS)])


def quarantined_views(lines: DataFrame, min_fields: int = 6) -> DataFrame:
    """Lines with too few fields."""
    return _fields(lines).where(F.size("_f") < min_fields).select("line")


def parse(lines: DataFrame) -> DataFrame:
    """Valid lines with a canonical page: the page cut before its last ``_``, if any."""
    return valid_views(lines).withColumn("canonical_page", strip_last_segment(F.col("page"), "_"))


_FIELDS_SQL = """
SELECT line, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+\\z', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(line, ',+\\z', ''), ',') END AS f
FROM view_lines
"""

PARSE_SQL = f"""
WITH s AS ({_FIELDS_SQL}), v AS (SELECT f[1] AS view_id, f[2] AS channel, f[3] AS page, f[4] AS "user",
                              f[5] AS view_time, f[6] AS view_date FROM s WHERE len(f) >= 6)
SELECT *, CASE WHEN contains(page, '_') THEN regexp_replace(page, '_[^_]*\\z', '') ELSE page END AS canonical_page FROM v
"""


def parse_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse view lines in one pass: parsed rows and quarantined short lines go to sibling folders."""
    out = run_dir(spark, "viewlog_parse", output_dir)
    f = _fields(read_view_lines(spark, tables_dir))
    ok = F.size("_f") >= 6
    rows = f.select("line", ok.alias("_ok"),
                    *[F.when(ok, F.col("_f")[i]).alias(name) for i, name in enumerate(VIEW_FIELDS)])
    rows = rows.withColumn("canonical_page", strip_last_segment(F.col("page"), "_"))
    write_checked(rows, F.col("_ok"), f"{out}/lines")
    return read_checked(spark, f"{out}/lines", LINES_SCHEMA).drop("line")


def heavy_users(views: DataFrame, more_than: int = 50) -> DataFrame:
    """Non-empty users with more than ``more_than`` valid lines, with their line counts."""
    return (views.where(F.col("user") != "").groupBy("user").agg(F.count(F.lit(1)).alias("views"))
                 .where(F.col("views") > more_than))


def top_heavy_users(views: DataFrame, more_than: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` most active heavy users."""
    return top_k(heavy_users(views, more_than), [F.col("views").desc(), F.col("user").asc()], k) \
        .select("rank", "user", "views")


HEAVY_USERS_SQL = f"""
WITH s AS ({_FIELDS_SQL}), v AS (SELECT f[4] AS "user" FROM s WHERE len(f) >= 6),
h AS (SELECT "user", count(*) AS views FROM v WHERE "user" <> '' GROUP BY 1 HAVING count(*) > 50),
r AS (SELECT CAST(row_number() OVER (ORDER BY views DESC, "user") AS INTEGER) AS rank, "user", views FROM h)
SELECT * FROM r WHERE rank <= 5
"""


def heavy_users_job(spark: SparkSession, tables_dir: str, more_than: int = 50, k: int = 5) -> DataFrame:
    """The most active view-log users among those with more than ``more_than`` lines."""
    return top_heavy_users(valid_views(read_view_lines(spark, tables_dir)), more_than, k)


def heavy_user_pages(views: DataFrame, more_than: int = 50, k: int = 5) -> DataFrame:
    """The pages most viewed by heavy users (pages as stored, pagination not folded).

    Lines are counted once per (user, page), partially aggregated before the
    shuffle; user totals and page totals both come from that materialized
    table, so the log is scanned once and a hot user costs one row per page.
    """
    per_pair = materialize(views.where(F.col("user") != "").groupBy("user", "page")
                           .agg(F.count(F.lit(1)).alias("_n")))
    heavy = (per_pair.groupBy("user").agg(F.sum("_n").alias("_views"))
                     .where(F.col("_views") > more_than).select("user"))
    pages = (per_pair.join(heavy, "user", "left_semi")
                     .groupBy("page").agg(F.sum("_n").alias("views")))
    return top_k(pages, [F.col("views").desc(), F.col("page").asc()], k).select("rank", "page", "views")


HEAVY_USER_PAGES_SQL = f"""
WITH s AS ({_FIELDS_SQL}), v AS (SELECT f[3] AS page, f[4] AS "user" FROM s WHERE len(f) >= 6),
h AS (SELECT "user" FROM v WHERE "user" <> '' GROUP BY 1 HAVING count(*) > 50),
p AS (SELECT page, count(*) AS views FROM v WHERE "user" IN (SELECT "user" FROM h) GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY views DESC, page) AS INTEGER) AS rank, page, views FROM p)
SELECT * FROM r WHERE rank <= 5
"""


def heavy_user_pages_job(spark: SparkSession, tables_dir: str, more_than: int = 50, k: int = 5) -> DataFrame:
    """The pages most viewed by view-log users with more than ``more_than`` lines."""
    return heavy_user_pages(valid_views(read_view_lines(spark, tables_dir)), more_than, k)


def _blank_trim(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (blanks and control characters)."""
    return F.regexp_replace(col, "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def daypart(hour: Column, minute: Column) -> Column:
    """Day-part label from hour and minute, first matching band wins.

    late_night 06:00-06:30, morning to 11:30, noon to 13:59, afternoon to
    17:59, dusk to 19:30, evening otherwise; so the small hours count as
    evening and late night is only the first half hour after six.
    """
    return (F.when((hour == 6) & (minute <= 30), "late_night")
             .when(((hour >= 6) & (hour < 11)) | ((hour == 11) & (minute <= 30)), "morning")
             .when((hour >= 11) & (hour < 14), "noon")
             .when((hour >= 14) & (hour < 18), "afternoon")
             .when((hour == 18) | ((hour == 19) & (minute <= 30)), "dusk")
             .otherwise("evening"))


def daypart_counts(views: DataFrame) -> DataFrame:
    """Valid lines per day part; lines whose hour or minute is not an integer are left out."""
    t = _blank_trim(F.col("view_time"))
    h_text = F.substring_index(t, ":", 1)
    m_text = F.regexp_extract(t, "^[^:]*:(.*):[^:]*\\z", 1)
    timed = (views.select(h_text.alias("_h"), m_text.alias("_m"))
                  .where(F.col("_h").rlike(INTEGER_TEXT) & F.col("_m").rlike(INTEGER_TEXT))
                  .select(F.col("_h").try_cast("int").alias("_h"), F.col("_m").try_cast("int").alias("_m"))
                  .where(F.col("_h").isNotNull() & F.col("_m").isNotNull()))
    return timed.groupBy(daypart(F.col("_h"), F.col("_m")).alias("daypart")).agg(F.count(F.lit(1)).alias("views"))


DAYPART_COUNTS_SQL = f"""
WITH s AS ({_FIELDS_SQL}),
v AS (SELECT regexp_replace(f[5], '^[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '', 'g') AS t FROM s WHERE len(f) >= 6),
p AS (SELECT split_part(t, ':', 1) AS h, regexp_extract(t, '^[^:]*:(.*):[^:]*\\z', 1) AS m FROM v),
n AS (SELECT TRY_CAST(h AS INTEGER) AS h, TRY_CAST(m AS INTEGER) AS m FROM p
      WHERE regexp_full_match(h, '[+-]?[0-9]+') AND regexp_full_match(m, '[+-]?[0-9]+'))
SELECT CASE WHEN h = 6 AND m <= 30 THEN 'late_night'
            WHEN (h >= 6 AND h < 11) OR (h = 11 AND m <= 30) THEN 'morning'
            WHEN h >= 11 AND h < 14 THEN 'noon'
            WHEN h >= 14 AND h < 18 THEN 'afternoon'
            WHEN h = 18 OR (h = 19 AND m <= 30) THEN 'dusk'
            ELSE 'evening' END AS daypart, count(*) AS views
FROM n WHERE h IS NOT NULL AND m IS NOT NULL GROUP BY 1
"""


def daypart_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View-log lines per part of the day."""
    return daypart_counts(valid_views(read_view_lines(spark, tables_dir)))


def search_lines(lines: DataFrame, needle: str, negate: bool = False) -> DataFrame:
    """Lines containing ``needle`` as a literal substring (or, negated, all other lines)."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    hit = F.col("line").contains(needle)
    return lines.where(~hit if negate else hit).select("line")


DEFAULT_NEEDLE = "/channel/"

LINE_SEARCH_SQL = f"SELECT line FROM view_lines WHERE contains(line, '{DEFAULT_NEEDLE}')"


def line_search_job(spark: SparkSession, tables_dir: str, needle: str = DEFAULT_NEEDLE,
                    negate: bool = False) -> DataFrame:
    """Raw view-log lines containing (or, negated, lacking) a literal text."""
    return search_lines(read_view_lines(spark, tables_dir), needle, negate)
