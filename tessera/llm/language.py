"""Language identification by nearest centroids of n-gram vectors.

A text becomes the hashed counts of its letter trigrams (blanks included), damped, weighted by inverse document
frequency and normalised.  Every language has a few centroids, found by spherical k-means over all its labelled
documents; a bounded sample only gives the centroids to start from.  A text takes the language of the centroid with the largest cosine, and is rejected when
that cosine is far below what the language's own training documents reach.  A short text has few of its language's
trigrams, which lowers any cosine with the root of its length, so the least accepted cosine falls likewise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm import textblocks
from tessera.llm.sampling import held_out, training_texts
from tessera.session import table_path

DIMENSIONS = 4096
SAMPLE_PER_LANGUAGE = 1000
CENTROIDS_PER_LANGUAGE = 3
ROUNDS = 3  # of k-means over all documents
REJECT_SHARE = 0.5
FULL_LENGTH = 400  # trigrams from which on the whole least cosine holds
UNDETERMINED = "und"

_BLOCK_BYTES, _BLOCK_ROWS = 1 << 20, 256


@dataclass
class LanguageModel:
    """Centroids (dimensions x centroids), each one's language and its lowest accepted cosine."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray


def trigram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashed letter-trigram counts (texts x dimensions), a few texts at a time."""
    for first in range(0, len(texts), _BLOCK_ROWS):
        for block in textblocks.blocks(texts.slice(first, _BLOCK_ROWS), _BLOCK_BYTES):
            data, at = textblocks.plain(block.data, block.offsets)
            data = data.astype(np.uint32)
            text = np.repeat(np.arange(block.rows, dtype=np.int32), np.diff(block.offsets))[at]
            if len(data) < 3:
                yield np.zeros((block.rows, DIMENSIONS), np.float32)
                continue
            code = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA6B)) ^ (data[2:] * np.uint32(0xC2B2AE35))
            code = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(20)
            inside = text[:-2] == text[2:]
            cells = text[:-2][inside].astype(np.int64) * DIMENSIONS + code[inside]
            yield np.bincount(cells, minlength=block.rows * DIMENSIONS).reshape(block.rows, DIMENSIONS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows * rows).sum(1, keepdims=True)), 1e-9)


def _sample_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [row.tobytes() for part in trigram_counts(batch.column("text")) for row in part]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(counts, pa.binary())], ["lang", "counts"])


def _added_up(texts: DataFrame, part: Callable[[np.ndarray, list[str]], Iterator[tuple[int, np.ndarray]]]) -> dict[int, np.ndarray]:
    """Sums by key of the whole numbers that ``part`` makes of trigram counts and their languages, over all texts."""
    schema = pa.schema([("key", pa.int32()), ("sums", pa.binary())])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            langs, done = batch.column("lang").to_pylist(), 0
            for counts in trigram_counts(batch.column("text")):
                for key, values in part(counts, langs[done : done + len(counts)]):
                    total[key] = total.get(key, 0) + values.astype(np.int64)
                done += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([values.tobytes() for values in total.values()], pa.binary())], schema=schema)

    def merged(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(values.as_py(), np.int64) for values in parts["sums"])
        return pa.table({"key": parts["key"][:1], "sums": [total.tobytes()]}, schema)

    rows = texts.mapInArrow(sums, "key int, sums binary").groupBy("key").applyInArrow(merged, "key int, sums binary").collect()
    return {row.key: np.frombuffer(row.sums, np.int64) for row in rows}


def _cluster(rows: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means, started from the mean and then the rows farthest from all centroids so far."""
    centroids = _unit(rows.mean(0, keepdims=True))
    for _ in range(min(count, len(rows)) - 1):
        centroids = np.vstack([centroids, rows[(rows @ centroids.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(1)
        centroids = _unit(np.vstack([rows[nearest == k].mean(0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))]))
    return centroids


def fit(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, clusters: int = CENTROIDS_PER_LANGUAGE, rounds: int = ROUNDS) -> LanguageModel:
    """Learn from the text and non-null ``lang`` of all documents that are not held out.

    Document frequencies, centroids and least cosines come from all of them, as sums that tasks make of their own texts.
    The centroids start from a clustering of at most ``per_language`` documents of each language, one task for each.
    """
    texts = documents.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & ~held_out()).select("text", "lang")
    seen = _added_up(texts, lambda counts, langs: iter([(0, np.append((counts > 0).sum(0), len(counts)))])).get(0, np.zeros(DIMENSIONS + 1))
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + 1

    def start(sample: pa.Table) -> pa.Table:
        rows = np.vstack([np.frombuffer(counts, np.float32) for counts in sample["counts"].to_pylist()])
        rows = _unit(np.log1p(rows) * idf)
        rows = rows[rows.any(1)]
        found = _cluster(rows, clusters) if len(rows) else rows
        columns = {"lang": [sample["lang"][0].as_py()] * len(found), "centroid": [row.tobytes() for row in found]}
        return pa.table(columns, pa.schema([("lang", pa.string()), ("centroid", pa.binary())]))

    sample = training_texts(documents, documents.select("doc_id", "lang"), "lang", per_language).mapInArrow(_sample_vectors, "lang string, counts binary")
    found = sample.groupBy("lang").applyInArrow(start, "lang string, centroid binary").orderBy("lang", "centroid").collect()
    languages = [row.lang for row in found]
    matrix = np.array([np.frombuffer(row.centroid, np.float32) for row in found], np.float32).reshape(-1, DIMENSIONS)
    if not languages:
        return LanguageModel(idf, np.ascontiguousarray(matrix.T), [], np.zeros(0))

    def nearest(counts: np.ndarray, langs: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectors of the texts with letters, the nearest centroid of each one's own language, and their cosine."""
        own = np.array(langs, object)[:, None] == np.array(languages, object)
        rows = _unit(np.log1p(counts) * idf)
        usable = rows.any(1) & own.any(1)
        rows, cosines = rows[usable], np.where(own, rows @ matrix.T, -1)[usable]
        return rows, cosines.argmax(1), cosines.max(1, initial=-1)

    def members(counts: np.ndarray, langs: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        rows, place, _ = nearest(counts, langs)
        return ((int(k), np.rint(rows[place == k] * 1e6).sum(0, dtype=float)) for k in np.unique(place))  # whole numbers add up alike in any order

    def cosines(counts: np.ndarray, langs: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        _, place, cosine = nearest(counts, langs)
        firsts = np.array([languages.index(lang) for lang in languages])[place]
        return ((int(k), np.bincount(np.rint(cosine[firsts == k].clip(0, 1) * 1000).astype(int), minlength=1001)) for k in np.unique(firsts))

    for _ in range(rounds):
        for k, total in _added_up(texts, members).items():
            matrix[k] = _unit(total[None].astype(float))[0]
    usual = {languages[k]: np.searchsorted(np.cumsum(times), 0.05 * times.sum()) / 1000 for k, times in _added_up(texts, cosines).items()}
    return LanguageModel(idf, np.ascontiguousarray(matrix.T), languages, np.array([usual.get(lang, 0.0) * REJECT_SHARE for lang in languages]))


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def predict(text: str | Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` (the cosine, 0 to 1) and ``accepted`` for every text.

    A text that is null or has no letter is ``und`` with score 0 and not accepted; so is every text when the model
    has learned no language.
    """

    @arrow_udf("struct<lang: string, score: double, accepted: boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        languages, scores, accepted = [], [], []
        for counts in trigram_counts(texts) if model.languages else ():
            cosines = _unit(np.log1p(counts) * model.idf) @ model.centroids
            best = cosines.argmax(1)
            score = cosines[np.arange(len(best)), best]
            languages += [model.languages[k] for k in best]
            scores.append(score)
            accepted.append(score >= model.floors[best] * np.sqrt(np.minimum(1, counts.sum(1) / FULL_LENGTH)))
        score = np.concatenate(scores).astype(float).clip(0, 1) if scores else np.zeros(len(texts))
        accept = np.concatenate(accepted) if accepted else np.zeros(len(texts), bool)
        languages = languages or [UNDETERMINED] * len(texts)
        for row in np.flatnonzero(score < 0.2):  # only texts with few letters come this low
            if not _has_letter(texts[row].as_py()):
                languages[row], score[row], accept[row] = UNDETERMINED, 0.0, False
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(score), pa.array(accept)], ["lang", "score", "accepted"])

    return nearest.asNondeterministic()(text)  # keeps a later filter from running it twice


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted``; columns of these names are replaced."""
    found = documents.withColumn("_found", predict("text", model))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score"), "accepted": F.col("_found.accepted")}).drop("_found")


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language was accepted, with their own columns only."""
    found = documents.withColumn("_found", predict("text", model))
    return found.where("_found.accepted").drop("_found")


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    found = identify(documents.select("doc_id", "text"), fit(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
