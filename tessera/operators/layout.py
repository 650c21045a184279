"""Output layouts: folders per bucket so readers prune whole buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def year_bucket(date_col: Column, years: Sequence[int]) -> Column:
    """The year as text when listed, else ``'other'``."""
    y = F.year(date_col)
    return F.when(y.isin(list(years)), y.cast("string")).otherwise(F.lit("other"))


def parity_bucket(key: Column) -> Column:
    """0 for even keys, 1 for odd ones (non-negative remainder); null keys go to 0."""
    return F.coalesce(F.pmod(key, F.lit(2)), F.lit(0)).cast("int")


def write_buckets(df: DataFrame, bucket: str, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write one folder per bucket value (``bucket=<value>``), all columns kept.

    Buckets are few (two parities, a handful of years), so the input tasks
    write directly, each at most one file per bucket it holds; clustering by
    the bucket column first would funnel the whole table through as many
    tasks as there are buckets.
    """
    df.write.mode(mode).format(fmt).partitionBy(bucket).save(path)


def read_bucket(spark: SparkSession, path: str, bucket: str, value: str, schema: StructType) -> DataFrame:
    """The rows that :func:`write_buckets` put into one folder, read from that folder alone.

    No other folder is listed or opened, so their number, size and state do not matter.  A bucket without rows has no
    folder and gives no rows.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{bucket}={value}")
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        rows = spark.read.schema(schema).parquet(f"{path}/{bucket}={value}")
    else:
        rows = spark.createDataFrame([], schema)
    return rows.select(F.lit(value).alias(bucket), *schema.names)


def resize(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Set the number of partitions: a full shuffle, or merging without one."""
    return df.repartition(n) if shuffle else df.coalesce(n)
