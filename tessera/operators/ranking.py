"""Ordering operators: a gap-free global index, global top-k and per-group top-n.

None of them moves all rows through one task.  A global index range-partitions
on the sort key and adds each range's offset; a global top-k keeps ``k`` rows
per task before merging; a per-group top-n lets Spark insert a partial group
limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_row_index(df: DataFrame, order: Sequence[Column | str], name: str = "row_index",
                   start: int = 0, partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in a total order.

    The input is range-partitioned on the sort
    key and sorted inside each range; each row's position inside its range
    comes from the partition-local id, and the ranges' cumulative sizes (one
    small row per range) give the offsets.  The tagged rows are checkpointed
    to the shared folder because range boundaries come from sampling and must
    not be drawn twice.
    """
    spark = df.sparkSession
    keys = _cols(order)
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_tid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    tagged = (tagged.withColumn("_range", F.shiftright("_tid", _POSITION_BITS))
                    .withColumn("_in_range", F.col("_tid").bitwiseAND((1 << _POSITION_BITS) - 1)))
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # one row per range partition: bounded by the partition count
    return (tagged.join(F.broadcast(offsets), "_range")
                  .withColumn(name, F.col("_offset") + F.col("_in_range") + F.lit(start))
                  .drop("_tid", "_range", "_in_range", "_offset"))


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, numbered 1..k in column ``rank``."""
    keys = _cols(order)
    head = df.orderBy(*keys).limit(k)
    # the window runs over at most k rows
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*keys)))


def rank_all(df: DataFrame, order: Sequence[Column | str], rank: str = "rank") -> DataFrame:
    """Rank every row 1..N in a total order (an integer ``rank`` column)."""
    return (with_row_index(df, order, name="_rank_index", start=1)
            .withColumn(rank, F.col("_rank_index").cast("int"))
            .drop("_rank_index"))


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int,
                    pos: str = "pos") -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n in column ``pos``.

    The filter on a literal row number lets Spark place a partial group limit
    ahead of the shuffle, so a hot group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= n)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (reliable checkpoint in the shared folder).

    Used for aggregates that later steps read more than once, so the large
    input they come from is scanned a single time.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
