"""Join shapes beyond a plain equi-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import with_row_index


def self_pairs(rows: DataFrame, key: str, node: str, block: int = 1000) -> DataFrame:
    """Every two rows with the same ``key`` and different ``node``, once, as structs ``a`` and ``b`` in either order.

    The rows of a popular key are dealt into parts of about ``block`` rows by their node.  Every two parts meet in a join
    key of their own, so that one key's pairs are spread over many tasks.  Other keys have one part and are not copied.
    """
    popular = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("_parts")).where("_parts > 1")
    dealt = rows.join(popular, key, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    dealt = dealt.withColumn("_part", F.pmod(F.xxhash64(node), F.col("_parts")).cast("int"))
    row, meet = F.struct(*rows.columns), [F.col(key).alias("_key"), F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_other"), "_part"]
    a = dealt.select(row.alias("a"), *meet).where("_part <= _other").select("a", "_key", F.col("_part").alias("_low"), F.col("_other").alias("_high"))
    b = dealt.select(row.alias("b"), *meet).where("_other <= _part").select("b", "_key", F.col("_other").alias("_low"), F.col("_part").alias("_high"))
    once = (F.col("_low") < F.col("_high")) | (F.col(f"a.{node}") < F.col(f"b.{node}"))
    return a.join(b, ["_key", "_low", "_high"]).where(once).select("a", "b")


def zip_rows(a: DataFrame, b: DataFrame, order_a: Sequence[Column | str], order_b: Sequence[Column | str],
             suffix: str = "_b") -> DataFrame:
    """Pair the i-th row of ``a`` with the i-th row of ``b`` (each in its own total order).

    Both sides get a gap-free index, then an equi-join on it.  The lengths
    must match; otherwise an error is raised instead of dropping rows.
    """
    n_a, n_b = a.count(), b.count()
    if n_a != n_b:
        raise ValueError(f"cannot pair {n_a} rows with {n_b} rows")
    left = with_row_index(a, order_a, name="_pos")
    right = with_row_index(b, order_b, name="_pos")
    right = right.select("_pos", *[F.col(c).alias(c + suffix if c in a.columns else c) for c in b.columns])
    return left.join(right, "_pos").drop("_pos")
