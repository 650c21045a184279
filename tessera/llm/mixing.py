"""Mixing sources to target weights by temperature, as plain Spark expressions.

Every source's share of the tokens is raised to an exponent between 0 (all sources alike) and 1 (as found) and
normalised again.  The exponent is searched by cutting its bracket into equal parts until the mix has the wanted
entropy, or until no source is repeated more often than allowed, whichever flattens less.

The weights are then realised under a budget of tokens.  A source's documents are dealt into blocks.  Its budget buys
whole passes over all blocks and then part of one more, which takes whole blocks in a random order and a part of the
last.  Every pass has a fresh order of blocks, and of documents within them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir, run_dir, table_path

ENTROPY_SHARE = 0.95
MOST_REPEATS = 4.0
BLOCKS = 1024
_PARTS, _CUTS = 32, 5


def count_tokens(text: str | Column) -> Column:
    """Words of a text, as a measure of its tokens; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mixing_exponent(sources: DataFrame, budget: float, entropy_share: float = ENTROPY_SHARE, most_repeats: float = MOST_REPEATS) -> float:
    """The smallest exponent whose mix has no more than the wanted entropy and repeats no source too often.

    ``sources`` has a positive ``share`` per source and the source's own ``tokens``.  ``entropy_share`` is the part
    of the entropy of equal weights.  The exponent is at most 1: sources that are found more alike than wanted stay as
    they are, and so they do when the budget is too large for the repetition limit.
    """

    def met(low: float, high: float) -> list[tuple[float, bool]]:
        tried = [low + (high - low) * part / _PARTS for part in range(_PARTS + 1)]
        power = F.exp(F.col("exponent") * F.log("share"))
        rows = sources.withColumn("exponent", F.explode(F.array(*map(F.lit, tried)))).groupBy("exponent").agg(
            F.sum(power).alias("total"), F.sum(power * F.log("share")).alias("logs"), F.max(power / F.col("tokens")).alias("densest"), F.count("*").alias("n")
        )
        good = lambda row: (
            math.log(row.total) - row.exponent * row.logs / row.total <= entropy_share * math.log(row.n) + 1e-12
            and budget * row.densest / row.total <= most_repeats + 1e-9
        )
        return [(row.exponent, good(row)) for row in rows.orderBy("exponent").collect()]

    low, high = 0.0, 1.0
    for _ in range(_CUTS):
        tried = met(low, high)
        first = next((place for place, (_, good) in enumerate(tried) if good), len(tried) - 1)
        low, high = tried[max(0, first - 1)][0], tried[first][0]
    return high


def _order(seed: int, *parts: Column | str) -> Column:
    return F.xxhash64(F.lit(seed), *parts)


def _with_keys(documents: DataFrame) -> DataFrame:
    """Add each document's key, the same for equal rows only, and its block."""
    key = F.xxhash64("doc_id", "text")
    return documents.withColumns({"_key": key, "_block": F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")})


def plan(keyed: DataFrame, budget: float | None = None, entropy_share: float = ENTROPY_SHARE, most_repeats: float = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """One row per source: its ``weight``, ``passes`` over all documents, and where its partial pass ends.

    ``keyed`` has ``source``, ``tokens``, ``_key`` and ``_block``.  ``budget`` defaults to the tokens there are.
    The partial pass ends at the last document that still fits; equal rows are taken together.  Sources without
    tokens have no row.
    """
    blocks = keyed.groupBy("source", "_block").agg(F.sum("tokens").alias("tokens")).checkpoint()
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = float(total if budget is None else budget)
    shares = sources.withColumn("share", F.col("tokens") / F.lit(float(total or 1)))
    power = F.pow("share", F.lit(mixing_exponent(shares, budget, entropy_share, most_repeats) if total else 1.0))
    weighed = shares.withColumn("power", power)
    weighed = weighed.crossJoin(F.broadcast(weighed.agg(F.sum("power").alias("powers"))))  # one row
    weighed = weighed.select("source", (F.col("power") / F.col("powers")).alias("weight"), "tokens")
    wanted = F.round(F.col("weight") * budget)  # whole tokens, or a rounding error costs a document
    passes = weighed.select("source", "weight", F.floor(wanted / F.col("tokens")).alias("passes"), F.pmod(wanted, F.col("tokens").cast("double")).alias("rest"))

    at = _order(seed, "p.passes", "p.source", "b._block")
    before = Window.partitionBy("source").orderBy("at", "_block").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.alias("b").join(passes.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source"))).select("p.*", "_block", "b.tokens", at.alias("at"))
    placed = placed.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    last = placed.where("before <= rest and before + tokens > rest").drop("tokens").checkpoint()

    fits = Window.partitionBy("k.source").orderBy("own").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cut = keyed.alias("k").join(last.alias("l"), F.col("k.source").eqNullSafe(F.col("l.source")) & (F.col("k._block") == F.col("l._block")))
    cut = cut.withColumn("own", _order(seed, "l.passes", "k._key")).withColumn("upto", F.sum("k.tokens").over(fits) + F.col("l.before"))
    ends = cut.where("upto <= rest").groupBy(F.col("k.source").alias("source")).agg(F.max("own").alias("last_own"))
    return last.alias("l").join(ends.alias("e"), F.col("l.source").eqNullSafe(F.col("e.source")), "left").select(
        "l.source", "weight", "passes", F.col("at").alias("last_at"), F.col("l._block").alias("last_block"), "last_own"
    )


def realise(keyed: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of a plan, once per pass, with ``pass``, ``block_order`` and ``order``.

    Sorting by these three gives the order of training.  Columns of these names are replaced.
    """
    keyed = keyed.drop("pass", "block_order", "order")
    columns = [F.col(f"k.`{name}`") for name in keyed.columns if name not in ("_key", "_block")]
    rows = keyed.alias("k").join(plan.alias("p"), F.col("k.source").eqNullSafe(F.col("p.source")))
    at, own = _order(seed, "p.passes", "p.source", "k._block"), _order(seed, "p.passes", "k._key")
    earlier = (at < F.col("p.last_at")) | ((at == F.col("p.last_at")) & (F.col("k._block") < F.col("p.last_block")))
    within = (F.col("k._block") == F.col("p.last_block")) & F.coalesce(own <= F.col("p.last_own"), F.lit(False))
    times = F.col("p.passes") + F.when(earlier | within, 1).otherwise(0)
    taken = rows.where(times > 0).select(*columns, "k._key", "k._block", F.explode(F.sequence(F.lit(0).cast("long"), times - 1)).alias("pass"))
    return taken.withColumns({"block_order": _order(seed, "pass", "source", "_block"), "order": _order(seed, "pass", "_key")}).drop("_key", "_block")


def _stored(plan: DataFrame) -> DataFrame:
    """The plan as a table, whose size Spark then knows: documents are shuffled to it only if it is large."""
    path = f"{run_dir(plan.sparkSession, 'source_mixing')}/plan"
    plan.write.parquet(path)
    return plan.sparkSession.read.parquet(path)


def mix(documents: DataFrame, budget: float | None = None, entropy_share: float = ENTROPY_SHARE, most_repeats: float = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """The documents mixed to their sources' weights, with all their columns and the order of training.

    Documents without a source form a source of their own.  Texts without words cost nothing.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    keyed = _with_keys(documents)
    counted = keyed.select("source", count_tokens("text").alias("tokens"), "_key", "_block").checkpoint()
    return realise(keyed, _stored(plan(counted, budget, entropy_share, most_repeats, seed)), seed)


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a mix of all sources takes, how often and in which order, with their tokens."""
    ensure_checkpoint_dir(spark)
    documents = _with_keys(spark.read.parquet(table_path(tables_dir, "documents")))
    counted = documents.select("doc_id", "source", count_tokens("text").alias("tokens"), "_key", "_block").checkpoint()
    return realise(counted, _stored(plan(counted)))
