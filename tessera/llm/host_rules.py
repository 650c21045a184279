"""Quality rules per document and per host, as plain Spark expressions.

A document fails when it is very short or mostly repeats itself.  Failures are summed per host, and each host's rate is
shrunk towards that of all hosts by a beta prior fitted to their rates, so that a host with three documents is not
condemned for two bad ones.  All documents of a host whose shrunk rate is too high are dropped with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir, table_path

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8
WORST_HOST_RATE = 0.8

_BLANKS = " \t\n\x0b\f\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(hashes: Column) -> Column:
    """How many words lie in an 8-word window that occurs twice or more, from the array of the words' hashes.

    Windows are compared by 64-bit hashes.  Only texts with a repeated window pay for sorting them.
    """
    windows = F.when(
        F.size(hashes) >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda at: F.xxhash64(*[F.get(hashes, at + step) for step in range(WINDOW)])),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
        return _let(placed, lambda rows: _let(repeats(rows), lambda starts: lengths(starts)))

    def repeats(rows: Column) -> Column:
        same = lambda row, at: F.coalesce(F.get(rows, at)["window"] == row["window"], F.lit(False))
        again = F.filter(rows, lambda row, at: same(row, at - 1) | same(row, at + 1))
        return F.sort_array(F.transform(again, lambda row: row["at"]))

    def lengths(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda start, at: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, at + 1) - start, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, own: total + own,
        )

    return _let(windows, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(covered(found)))


def measures(text: str = "text") -> dict[str, Column]:
    """``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of a text; all 0 for null."""
    whole = F.coalesce(F.col(text), F.lit(""))
    stripped = F.btrim(whole, F.lit(_BLANKS))
    words = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, f"[{_BLANKS}]+"))
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    counts = _let(hashes, lambda own: F.struct(F.size(own).cast("long").alias("n_words"), repeated_words(own).alias("n_repeat_words")))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    return {
        "_counts": counts,
        "word_chars": F.length(F.translate(whole, _BLANKS, "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _let(lines, lambda own: (F.size(own) - F.size(F.array_distinct(own))).cast("long")),
    }


def host_verdicts(documents: DataFrame, worst_rate: float = WORST_HOST_RATE) -> DataFrame:
    """One row per ``host`` with its documents, failures, shrunk failure rate and verdict ``host_kept``.

    The beta prior matches the mean and the spread of the hosts' rates beyond what their sizes explain, each host
    weighted by its documents.  With one host, or no spread, the prior is worth ten documents at the common rate.
    """
    hosts = documents.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    rate, n = F.col("failed") / F.col("n"), F.col("n")
    totals = hosts.agg(F.sum("failed").alias("f"), F.sum("n").alias("d"), F.sum(n * rate * rate).alias("square"), F.count("*").alias("hosts"))
    mean, spread = F.col("f") / F.col("d"), F.col("square") / F.col("d") - F.pow(F.col("f") / F.col("d"), 2)
    noise = mean * (1 - mean) * F.col("hosts") / F.col("d")
    strength = F.when(spread > noise, F.least(F.greatest(mean * (1 - mean) / (spread - noise) - 1, F.lit(1.0)), F.lit(1000.0))).otherwise(10.0)
    prior = totals.select(mean.alias("mean"), strength.alias("strength"))
    shrunk = (F.col("failed") + F.col("mean") * F.col("strength")) / (n + F.col("strength"))
    rated = hosts.crossJoin(F.broadcast(prior)).withColumn("host_rate", shrunk)  # the prior is one row
    return rated.select("host", "n", "failed", "host_rate", (F.col("host_rate") < worst_rate).alias("host_kept"))


def judge(documents: DataFrame, host: str | Column, text: str = "text", worst_rate: float = WORST_HOST_RATE) -> DataFrame:
    """``doc_id`` with its measures, ``base_failed``, the host's ``host_rate`` and ``kept``.

    Documents without a host are judged by their own rules only.  The measures are written to the checkpoint folder
    once, without the texts, and serve both the sums per host and the result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    host = F.col(host) if isinstance(host, str) else host
    measured = documents.select("doc_id", host.alias("host"), *[column.alias(name) for name, column in measures(text).items()])
    measured = measured.select("*", "_counts.n_words", "_counts.n_repeat_words").drop("_counts")
    short = F.col("n_words") < LEAST_WORDS
    failed = short | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed).checkpoint()
    verdicts = host_verdicts(measured.where("host is not null"), worst_rate).select("host", "host_rate", "host_kept")
    kept = ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))
    return measured.join(verdicts, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "host_rate"
    )


def host_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules' measures and verdicts for every document; its ``source`` is the host."""
    return judge(spark.read.parquet(table_path(tables_dir, "documents")), "source")
