"""Daily quote time series: returns, moving-average forecasts, gaps and yearly summaries.

A symbol's series is the natural partition: every window is
``partitionBy(symbol).orderBy(trade_date)``, so each task sorts whole series
and no global order is needed.  Vendor copies of a (symbol, trade_date) row
are dropped first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.layout import read_bucket, write_buckets, year_bucket
from tessera.operators.ranking import with_row_index
from tessera.schemas import columns
from tessera.session import run_dir, work_root
from tessera.sources import catalog
from tessera.sources.files import read_quoted, read_table

QUOTES_SCHEMA = columns(
    "symbol string, trade_date string, open double, high double, close double, low double, volume double, "
    "price_change double, p_change double, ma5 double, ma10 double, ma20 double, v_ma5 double, v_ma10 double, "
    "v_ma20 double, turnover double, halt int")


def read_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quotes with their declared schema."""
    return read_table(spark, tables_dir, "daily_quotes", QUOTES_SCHEMA)


def trading_day(col: str = "trade_date"):
    """A ``yyyy-MM-dd`` text parsed to a date (null when malformed)."""
    return F.try_to_date(F.col(col), "yyyy-MM-dd")


def one_row_per_day(quotes: DataFrame) -> DataFrame:
    """Drop vendor copies: rows equal in (symbol, trade_date) are the same bar."""
    return quotes.dropDuplicates(["symbol", "trade_date"])


def _series() -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date")


def pct_change(quotes: DataFrame, value: str = "close") -> DataFrame:
    """Fractional change from the previous remaining row, after dropping zero and missing values."""
    kept = (one_row_per_day(quotes)
            .where(F.col(value).isNotNull() & (F.col(value) != 0))
            .select("symbol", trading_day().alias("trade_date"), F.col(value).alias("close")))
    prev = F.lag("close").over(_series())
    return (kept.withColumn("prev_close", prev).where(F.col("prev_close").isNotNull())
                .withColumn("pct_change", (F.col("close") - F.col("prev_close")) / F.col("prev_close")))


PCT_CHANGE_SQL = """
WITH d AS (SELECT DISTINCT ON (symbol, trade_date) symbol, CAST(trade_date AS DATE) AS trade_date, close
           FROM daily_quotes),
k AS (SELECT * FROM d WHERE close IS NOT NULL AND close <> 0),
l AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM k)
SELECT symbol, trade_date, close, prev_close, (close - prev_close) / prev_close AS pct_change
FROM l WHERE prev_close IS NOT NULL
"""


def pct_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day fractional change of the close per symbol, zero and missing closes dropped first."""
    return pct_change(read_quotes(spark, tables_dir))


def sma_forecast(quotes: DataFrame, value: str = "open", n: int = 10) -> DataFrame:
    """Forecast each value as the mean of the previous ``n`` values (current row excluded).

    Only full frames are reported: the first ``n`` rows of a series yield none.
    """
    kept = (one_row_per_day(quotes).where(F.col(value).isNotNull())
            .select("symbol", trading_day().alias("trade_date"), F.col(value).alias("actual")))
    w = _series()
    return (kept.withColumn("_i", F.row_number().over(w))
                .withColumn("forecast", F.avg("actual").over(w.rowsBetween(-n, -1)))
                .where(F.col("_i") > n)
                .select("symbol", "trade_date", "forecast", "actual"))


MOVING_AVERAGE_SQL = """
WITH d AS (SELECT DISTINCT ON (symbol, trade_date) symbol, CAST(trade_date AS DATE) AS trade_date, open
           FROM daily_quotes),
k AS (SELECT * FROM d WHERE open IS NOT NULL),
w AS (SELECT symbol, trade_date, open AS actual,
             row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS i,
             avg(open) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS forecast
      FROM k)
SELECT symbol, trade_date, forecast, actual FROM w WHERE i > 10
"""


def moving_average_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each day's open forecast as the mean of the previous ``n`` opens of the symbol."""
    return sma_forecast(read_quotes(spark, tables_dir), "open", n)


LAYOUT_COLUMNS = ["bucket", "symbol", "trade_date", "open", "close"]


def write_by_year(quotes: DataFrame, path: str, years: Sequence[int]) -> None:
    """Write quotes in one folder per listed year and one ``other`` folder, all columns kept."""
    write_buckets(quotes.withColumn("bucket", year_bucket(trading_day(), years)), "bucket", path)


def layout_by_year_job(spark: SparkSession, tables_dir: str, years: Sequence[int] = (2013, 2014, 2015),
                       output_dir: str | None = None) -> DataFrame:
    """Write quotes in one folder per listed year and one ``other`` folder, all columns kept."""
    out = run_dir(spark, "quotes_layout_by_year", output_dir)
    write_by_year(read_quotes(spark, tables_dir), f"{out}/quotes_by_year", years)
    schema = columns("symbol string, trade_date string, open double, close double, bucket string")
    return spark.read.schema(schema).parquet(f"{out}/quotes_by_year").select(*LAYOUT_COLUMNS)


LAYOUT_BY_YEAR_SQL = """
SELECT CASE WHEN year(CAST(trade_date AS DATE)) IN (2013, 2014, 2015) THEN CAST(year(CAST(trade_date AS DATE)) AS VARCHAR)
            ELSE 'other' END AS bucket, symbol, trade_date, open, close
FROM daily_quotes
"""


def read_year_job(spark: SparkSession, tables_dir: str, years: Sequence[int] = (2022, 2023, 2024), bucket: str = "2023",
                  output_dir: str | None = None) -> DataFrame:
    """Quotes of one listed year, or ``other``, read back from its folder of the layout by year."""
    if bucket not in {"other", *map(str, years)}:
        raise ValueError(f"no folder for {bucket!r}: choose one of {[*map(str, years), 'other']}")
    out = f"{run_dir(spark, 'quotes_layout_read_back', output_dir)}/quotes_by_year"
    write_by_year(read_quotes(spark, tables_dir), out, years)
    return read_bucket(spark, out, "bucket", bucket, QUOTES_SCHEMA)


READ_YEAR_SQL = "SELECT '2023' AS bucket, * FROM daily_quotes WHERE year(CAST(trade_date AS DATE)) = 2023"


def load_delimited(spark: SparkSession, files: str, database: str = "market", table: str = "daily_quotes", sep: str = ",",
                   location: str | None = None) -> DataFrame:
    """Replace a catalog table's content with the vendor's delimited quote files and read the table back.

    Every file starts with a line that names its columns.  Database and table are created if absent; ``location`` is the
    folder of a new database, by default in the shared work folder.
    """
    base = location or f"{work_root(spark)}/warehouse/{database}.db"
    catalog.create_database(spark, database, base)
    catalog.create_table(spark, database, table, QUOTES_SCHEMA, location=f"{base}/{table}")
    catalog.overwrite_table(read_quoted(spark, files, QUOTES_SCHEMA, sep), database, table)
    return spark.table(f"`{database}`.`{table}`")


LOAD_DELIMITED_SQL = "SELECT * FROM daily_quotes"


def missing_days(quotes: DataFrame) -> DataFrame:
    """(symbol, date) pairs inside the symbol's range on which the market traded but the symbol has no row.

    The market calendar (distinct dates, bounded by the number of days) gets
    a gap-free index; per symbol, consecutive present indexes that differ by
    more than one enclose the missing days.  No symbol-by-calendar product is
    built.
    """
    present = (quotes.select("symbol", trading_day().alias("trade_date"))
                     .where(F.col("trade_date").isNotNull()).distinct())
    calendar = with_row_index(present.select("trade_date").distinct(), ["trade_date"], name="_day")
    indexed = present.join(calendar, "trade_date").select("symbol", "_day")
    prev = F.lag("_day").over(Window.partitionBy("symbol").orderBy("_day"))
    gaps = (indexed.withColumn("_prev", prev)
                   .where(F.col("_day") - F.col("_prev") > 1)
                   .select("symbol", F.explode(F.sequence(F.col("_prev") + 1, F.col("_day") - 1)).alias("_day")))
    return gaps.join(calendar, "_day").select("symbol", "trade_date")


MISSING_DAYS_SQL = """
WITH p AS (SELECT DISTINCT symbol, CAST(trade_date AS DATE) AS d FROM daily_quotes),
cal AS (SELECT DISTINCT d FROM p),
r AS (SELECT symbol, min(d) AS lo, max(d) AS hi FROM p GROUP BY symbol)
SELECT r.symbol, cal.d AS trade_date FROM r JOIN cal ON cal.d BETWEEN r.lo AND r.hi
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.symbol = r.symbol AND p.d = cal.d)
"""


def missing_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market trading days missing from a symbol's own date range."""
    return missing_days(read_quotes(spark, tables_dir))


def yearly_summary(quotes: DataFrame) -> DataFrame:
    """Per symbol and year: trading days, suspended days, and the range and mean of positive closes."""
    days = one_row_per_day(quotes).withColumn("_d", trading_day())
    positive = F.when(F.col("close") > 0, F.col("close"))
    return (days.groupBy("symbol", F.year("_d").alias("year"))
                .agg(F.count("_d").alias("days"),
                     F.count_if(F.col("halt") == 1).alias("halted_days"),
                     F.min(positive).alias("low_close"),
                     F.max(positive).alias("high_close"),
                     F.avg(positive).alias("avg_close")))


YEARLY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (symbol, trade_date) symbol, CAST(trade_date AS DATE) AS d, close, halt FROM daily_quotes)
SELECT symbol, CAST(year(d) AS INTEGER) AS year, count(d) AS days, count(*) FILTER (WHERE halt = 1) AS halted_days,
       min(close) FILTER (WHERE close > 0) AS low_close, max(close) FILTER (WHERE close > 0) AS high_close,
       avg(close) FILTER (WHERE close > 0) AS avg_close
FROM d GROUP BY 1, 2
"""


def yearly_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and year: trading days, suspended days, and the range and mean of positive closes."""
    return yearly_summary(read_quotes(spark, tables_dir))


def daily_panel(quotes: DataFrame) -> DataFrame:
    """One row per symbol and market day within the symbol's range, whether it was quoted or not.

    ``close`` is the day's positive close, or else the latest one before it, or null if there is none.
    """
    dated = one_row_per_day(quotes).select("symbol", trading_day().alias("trade_date"), F.when(F.col("close") > 0, F.col("close")).alias("_own"))
    dated = dated.where(F.col("trade_date").isNotNull())
    days = dated.select("symbol", "trade_date").unionByName(missing_days(quotes))
    panel = dated.join(days, ["symbol", "trade_date"], "right")
    return panel.select("symbol", "trade_date", F.col("_own").isNotNull().alias("quoted"), F.last("_own", ignorenulls=True).over(_series()).alias("close"))


DAILY_PANEL_SQL = f"""
WITH own AS (SELECT DISTINCT ON (symbol, trade_date) symbol, CAST(trade_date AS DATE) AS trade_date, CASE WHEN close > 0 THEN close END AS own
             FROM daily_quotes),
a AS (SELECT * FROM own UNION ALL SELECT symbol, trade_date, NULL FROM ({MISSING_DAYS_SQL}))
SELECT symbol, trade_date, own IS NOT NULL AS quoted, last_value(own IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date) AS close FROM a
"""


def daily_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing price of every symbol on every market day, carried over days without a quote."""
    return daily_panel(read_quotes(spark, tables_dir))


def forecast_backtest(quotes: DataFrame, value: str = "open", windows: Sequence[int] = (5, 10, 20)) -> DataFrame:
    """How well the mean of the ``n`` values before it forecasts each value of a symbol, for several ``n``.

    Zero and missing values are dropped first.  All ``n`` are scored on the same rows, those after the longest window;
    a symbol without such rows has no result.  ``best`` marks the lowest error, rounded to six decimals, and the
    smallest ``n`` of equal ones.
    """
    kept = one_row_per_day(quotes).where(F.col(value) != 0).select("symbol", "trade_date", F.col(value).alias("_value"))
    place = F.row_number().over(_series()).alias("_place")
    squares = [(F.pow(F.avg("_value").over(_series().rowsBetween(-n, -1)) - F.col("_value"), F.lit(2))).alias(f"_{n}") for n in windows]
    errors = kept.select("symbol", place, *squares).where(F.col("_place") > max(windows)).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"), *(F.round(F.sqrt(F.avg(f"_{n}")), 6).alias(f"_{n}") for n in windows))
    tried = F.array(*(F.struct(F.col(f"_{n}").alias("rmse"), F.lit(n).alias("n")) for n in windows))
    return errors.select("symbol", "days", F.array_min(tried).alias("_best"), F.inline(tried)).select(
        "symbol", "n", "days", "rmse", (F.col("n") == F.col("_best.n")).alias("best"))


FORECAST_BACKTEST_SQL = """
WITH d AS (SELECT DISTINCT ON (symbol, trade_date) symbol, trade_date, open FROM daily_quotes),
k AS (SELECT * FROM d WHERE open <> 0),
w AS (SELECT symbol, open, row_number() OVER s AS i, avg(open) OVER (s ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS f5,
             avg(open) OVER (s ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS f10, avg(open) OVER (s ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS f20
      FROM k WINDOW s AS (PARTITION BY symbol ORDER BY trade_date)),
e AS (SELECT symbol, unnest([5, 10, 20]) AS n, open, unnest([f5, f10, f20]) AS f FROM w WHERE i > 20),
r AS (SELECT symbol, n, count(*) AS days, round(sqrt(avg((f - open) * (f - open))), 6) AS rmse FROM e GROUP BY 1, 2)
SELECT symbol, n, days, rmse, row_number() OVER (PARTITION BY symbol ORDER BY rmse, n) = 1 AS best FROM r
"""


def forecast_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the five-, ten- and twenty-day moving average as a forecast of each symbol's open, the best one marked."""
    return forecast_backtest(read_quotes(spark, tables_dir))
