"""How the sources of a language differ in their use of words.

Every source gives each frequent term of its language a smoothed probability.  The report lists how far apart any two
sources of a language are, and which terms each source uses more than its language does.

Only digests of terms are counted, grouped and shuffled.  Text comes last: the smallest and the largest term behind
each digest that is kept.  Where these differ, several terms share the digest, and these are counted again by their text.
A result gets its text by a join on the digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import textblocks
from tessera.session import run_dir, table_path

SCALE = 1_000_000_000  # probabilities are whole numbers of billionths, plus one
SMOOTHING = 5

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
words AS (
  SELECT doc, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM docs
), kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
cells AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, k.n AS all_n,
         sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, g.source) AS own, sum(k.n) OVER (PARTITION BY g.lang, g.source) AS whole,
         count(*) OVER (PARTITION BY g.lang, g.source) AS v
  FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
), shares AS (
  SELECT lang, source, term, n, 1 + 1000000000::HUGEINT * (n + 5) // (own + 5 * v) AS p, 1 + 1000000000::HUGEINT * (all_n + 5) // (whole + 5 * v) AS q FROM cells
), apart AS (SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
found AS (
  SELECT g.lang, g.source, 'pair' AS part, h.source AS item, coalesce(value, 0)::BIGINT AS value
  FROM groups g JOIN groups h ON g.lang = h.lang AND g.source <> h.source LEFT JOIN apart a ON a.lang = g.lang AND a.source = g.source AND a.item = h.source
  UNION ALL SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""

_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _terms(column: pa.Array) -> Iterator[tuple[textblocks.Block, pa.Array, np.ndarray, np.ndarray]]:
    """Per block of texts: its distinct terms, the number of every term that occurs, and the text it occurs in."""
    for block in textblocks.blocks(column):
        inside = _IN_TERM[block.data]
        found = textblocks.runs(inside, block.offsets)
        offsets = np.concatenate([[0], np.cumsum(found.ends - found.starts)])
        terms = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(block.data[inside]))
        terms = terms.dictionary_encode()
        yield block, terms.dictionary, terms.indices.to_numpy(), np.repeat(np.arange(block.rows), np.diff(found.firsts))


def _digests(terms: pa.Array, bits: int) -> np.ndarray:
    ends = np.frombuffer(terms.buffers()[1], np.int64)[: len(terms) + 1] if len(terms) else np.zeros(1, np.int64)
    data = np.frombuffer(terms.buffers()[2], np.uint8)[: ends[-1]] if ends[-1] else np.empty(0, np.uint8)
    return (textblocks.range_hashes(data, ends[:-1], ends[1:]) >> np.uint64(64 - bits)).view(np.int64)


def _count(batches: Iterator[pa.RecordBatch], bits: int, spelled: bool) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term of a block, by language and source."""
    for batch in batches:
        langs, sources = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
        groups = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        for block, terms, numbers, texts in _terms(batch.column("text")):
            own, group = np.unique(groups[block.first : block.first + block.rows], return_inverse=True)
            cells = np.sort((group[texts] * max(len(terms), 1) + numbers) * block.rows + texts)
            begins = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[: len(cells)])  # of a document's equal terms
            cells = cells[begins] // block.rows
            firsts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[: len(cells)])  # of a group's equal terms
            group, term = np.divmod(cells[firsts], max(len(terms), 1))
            lang, source = np.divmod(own[group], len(sources.dictionary))
            columns = {
                "lang": langs.dictionary.take(pa.array(lang)), "source": sources.dictionary.take(pa.array(source)), "digest": pa.array(_digests(terms, bits)[term]),
                "n": pa.array(np.diff(np.append(begins[firsts], len(numbers)))), "documents": pa.array(np.diff(np.append(firsts, len(cells)))),
            }
            if spelled:
                columns["term"] = terms.take(pa.array(term)).cast(pa.string())
            yield pa.RecordBatch.from_pydict(columns)


def _spell(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The distinct terms of every block with their digests."""
    for batch in batches:
        for _, terms, _, _ in _terms(batch.column("text")):
            yield pa.RecordBatch.from_arrays([pa.array(_digests(terms, bits)), terms.cast(pa.string())], ["digest", "term"])


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a batch's terms of how far apart every two sources are, from one list of probabilities per term."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        numbers = langs.indices.to_numpy()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            lists = batch.column("shares").filter(pa.array(numbers == number))
            shares = lists.flatten().to_numpy().reshape(len(lists), -1)
            apart = np.array([np.abs(shares - shares[:, [source]]).sum(0) for source in range(shares.shape[1])])
            one, other = np.nonzero(~np.eye(len(apart), dtype=bool))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(one), pa.string()), pa.array(one), pa.array(other), pa.array(apart[one, other])], ["lang", "one", "other", "value"])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed probability of a term, exact at any size."""
    return 1 + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(19,0)"), (total + SMOOTHING * terms).cast("decimal(19,0)"))


def divergence(documents: DataFrame, least_documents: int = 30, most_terms: int = 50, digest_bits: int = 64) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    Part ``pair`` has each other source of the language and the sum of differences over all kept terms, the largest
    first.  Part ``term`` has the ``most_terms`` terms that the source uses more than the language as a whole, by difference.
    Terms are runs of letters and other characters beyond ASCII, with A-Z lower-cased; a language keeps those that at least
    ``least_documents`` of its documents have.  Nulls in ``text``, ``lang`` and ``source`` count as empty text, which is a
    language or source of its own.  Repeated rows count as documents of their own.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "source_divergence")

    def save(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    filled = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = "lang string, source string, digest long, n long, documents long"
    listed = F.collect_list(F.struct("source", "n")).alias("counts")  # one entry per source of the language

    def frequent(rows: DataFrame, *term: str) -> DataFrame:
        rows = rows.groupBy("lang", *term, "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        rows = rows.groupBy("lang", *term).agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"), listed)
        return rows.where(F.col("documents") >= least_documents).drop("documents")

    kept = save(frequent(filled.mapInArrow(partial(_count, bits=digest_bits, spelled=False), counted), "digest"), "digests")
    spelled = filled.select("text").mapInArrow(partial(_spell, bits=digest_bits), "digest long, term string")
    spelled = spelled.join(kept.select("digest").distinct(), "digest", "left_semi").groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last"))
    spelled = save(spelled, "terms")

    shared = spelled.where("term <> last").select("digest")
    kept = kept.withColumn("shared", F.lit(None).cast("string"))  # the text of a term whose digest is not its own
    if not shared.isEmpty():
        again = filled.mapInArrow(partial(_count, bits=digest_bits, spelled=True), f"{counted}, term string").join(shared, "digest", "left_semi")
        again = frequent(again, "digest", "term").withColumnRenamed("term", "shared")
        kept = save(kept.join(shared, "digest", "left_anti").unionByName(again), "kept")

    whole = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total"))
    cells = kept.select("lang", "digest", "shared", F.col("n").alias("lang_n"), F.explode("counts").alias("own")).select("lang", "digest", "shared", "lang_n", "own.*")
    groups = filled.select("lang", "source").distinct().join(cells.groupBy("lang", "source").agg(F.sum("n").alias("own")), ["lang", "source"], "left").join(whole, "lang", "left")
    groups = save(groups.select("lang", "source", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("own", "terms", "total"))), "groups")

    used = cells.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("own"), F.col("terms")))
    used = used.withColumn("value", F.col("share") - _share(F.col("lang_n"), F.col("total"), F.col("terms")))
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    most = used.where("value > 0").withColumn("place", F.rank().over(first)).where(F.col("place") <= most_terms)  # with all ties
    most = most.join(spelled, "digest").select("lang", "source", F.lit("term").alias("part"), F.coalesce("shared", "term").alias("item"), "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    most = most.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)

    sources = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "own", "terms"))).alias("sources"))
    counts = F.map_from_entries("counts")
    shares = F.transform("sources", lambda group: _share(F.coalesce(counts[group["source"]], F.lit(0)), group["own"], group["terms"]))
    apart = kept.join(sources, "lang").select("lang", shares.alias("shares")).mapInArrow(_distances, "lang string, one long, other long, value long")
    apart = apart.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    named = sources.select("lang", F.posexplode("sources.source").alias("number", "source"))
    pairs = named.alias("a").join(named.alias("b"), (F.col("a.lang") == F.col("b.lang")) & (F.col("a.number") != F.col("b.number")))
    pairs = pairs.select("a.lang", "a.source", F.col("b.source").alias("item"), F.col("a.number").cast("long").alias("one"), F.col("b.number").cast("long").alias("other"))
    pairs = pairs.join(apart, ["lang", "one", "other"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(most)


def divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and each source's fifty most typical terms."""
    return divergence(spark.read.parquet(table_path(tables_dir, "documents")))
