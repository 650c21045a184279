"""Running totals in a global order without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, order: Sequence[Column], sums: Sequence[str], prefix: str = "cum_",
                   partitions: int | None = None) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over all rows up to and including this one in ``order``.

    Rows are range-partitioned on the order (the order must be total); each
    range computes its own running sums and adds the totals of all earlier
    ranges, a table with one row per range.  The ranged rows are checkpointed
    because range boundaries come from sampling.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
                .withColumn("_range", F.spark_partition_id())
                .checkpoint(eager=True))
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # one row per range partition: bounded by the partition count
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                                         for c in sums])
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), "_range")
    for c in sums:
        out = out.withColumn(f"{prefix}{c}", F.sum(c).over(inside) + F.col(f"_off_{c}"))
    return out.drop("_range", *[f"_off_{c}" for c in sums])
