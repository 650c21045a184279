"""Share-of-total arithmetic shared by the percentage reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import materialize


def percent(part: Column, whole: Column, digits: int) -> Column:
    """``100 * part / whole`` rounded half up to ``digits`` decimals.

    The quotient is taken in decimal arithmetic so the half-up rounding acts
    on the exact value, not on a binary approximation of it.
    """
    exact = (part.cast("decimal(18,0)") * F.lit(100).cast("decimal(3,0)")) / whole.cast("decimal(18,0)")
    return F.round(exact, digits).cast("double")


def with_total(groups: DataFrame, count_col: str, total_col: str) -> DataFrame:
    """Attach the sum of ``count_col`` over all groups to every group row.

    The groups are materialized once, so the input they aggregate is not
    scanned again for the total; the total is a one-row aggregate, so
    broadcasting it is size-safe.
    """
    groups = materialize(groups)
    total = groups.agg(F.sum(count_col).alias(total_col))
    return groups.crossJoin(F.broadcast(total))
