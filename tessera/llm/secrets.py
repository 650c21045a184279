"""Secrets in texts: fixed patterns, and guess costs of values in credential contexts.

Fixed patterns find assignments to names such as ``password`` or ``api_key``, cloud access keys and long hex runs.
Beside them, any value that follows a word for credentials is priced: the least number of guesses that build it up
from common words, dates, repeats, keyboard walks and brute-force stretches.  A value that is costly to guess is
added as a ``password``; "the password is wrong" is not, since other documents hold the word "wrong" too.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm import spans as marks
from tessera.llm.spans import Span
from tessera.session import ensure_checkpoint_dir, table_path

KINDS = ("assign", "access", "hex")
ADDED = "password"
LEAST_COST = 9.0  # decimal digits of the number of guesses
COST_LIMIT = 40.0
MOST_WORDS = 500_000

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]++")
_HEX = re.compile(r"[0-9a-f]{24,}+")
_CONTEXT_NAME = r"""(?<![A-Za-z0-9])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[ _-]?key|access[ _-]?key|private[ _-]?key|auth(?:orization)?|bearer|login)"""
_CONTEXT_VALUE = r"""["']?(?:\x20?[:=]\x20*+|\x20is\x20|\x20)["']?([^\s"'<>]{6,}+)"""
_CONTEXT = re.compile(f"(?ai:{_CONTEXT_NAME}){_CONTEXT_VALUE}")
_CONTEXT_STEMS = ("pass", "pwd", "secret", "token", "credential", "key", "auth", "bearer", "login")  # one is in every match of _CONTEXT

#: Words that are common in passwords, and rows of keys that fingers walk along.
COMMON_WORDS = (
    "password passwd admin administrator login welcome letmein master secret dragon monkey shadow sunshine princess football "
    "baseball superman batman michael jordan hunter ranger buster thomas robert soccer killer george charlie andrew michelle "
    "love jessica pepper daniel access joshua maggie starwars silver william dallas yankees hello summer winter spring autumn "
    "freedom whatever computer internet qwerty changeme default example test guest user root token key null none true false"
).split()
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")

_WORD_COST = {word: math.log10(rank + 10) for rank, word in enumerate(COMMON_WORDS)}
_LONGEST_WORD = 26
_WALKS = tuple(row[::step] for row in KEY_ROWS for step in (1, -1))
_DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12][0-9]|3[01]))?|(?:0[1-9]|[12][0-9]|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?[0-9]{2}")
_LONGEST_WALK = 26


def _brute_force(character: str) -> float:
    if character.isdigit():
        return 1.0
    return math.log10(26) if character.isalpha() else math.log10(33)


def common_words(documents: DataFrame, most: int = MOST_WORDS) -> dict[str, float]:
    """Guess costs of the words that several documents hold, the most frequent being the cheapest.

    A word counts once per document, and not where it is itself a value in a credential context.  Words with less than
    a ``most``-th of all counts are left out, so there are at most ``most``.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prose = F.regexp_replace(F.lower("text"), _CONTEXT_NAME + _CONTEXT_VALUE, " ")
    words = documents.select(F.explode(F.array_distinct(F.split(prose, r"\P{L}+"))).alias("word")).where(F.length("word").between(3, _LONGEST_WORD))
    counts = words.groupBy("word").count().where("count > 1").checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    rows = counts.where(F.col("count") * most >= total).orderBy(F.desc("count"), "word").collect()
    return {row.word: math.log10(rank + 10) for rank, row in enumerate(rows)} | _WORD_COST


def _segments(value: str, lower: str, start: int, words: dict[str, float]) -> list[tuple[int, float]]:
    """Ends and costs of the patterns that begin at a position."""
    found = [(start + 1, _brute_force(value[start]))]
    for end in range(start + 3, min(len(value), start + _LONGEST_WORD) + 1):
        if (cost := words.get(lower[start:end])) is not None:
            found.append((end, cost + (0 if value[start:end].islower() else math.log10(2))))
    if date := _DATE.match(value, start):
        found += [(end, math.log10(365 * 100) if end - start > 4 else 2.0) for end in {date.end(), start + 4} if end <= date.end()]
    end = start + 1
    while end < len(value) and value[end] == value[start] and end - start < _LONGEST_WALK:
        end += 1
        if end - start >= 3:
            found.append((end, _brute_force(value[start]) + math.log10(end - start)))
    for row in _WALKS:
        at = row.find(lower[start])
        end = start
        while at >= 0 and end < len(value) and at + end - start < len(row) and lower[end] == row[at + end - start]:
            end += 1
            if end - start >= 3:
                found.append((end, math.log10(len(row) * (end - start) * len(_WALKS))))
    return found


def guess_cost(value: str, words: dict[str, float] = _WORD_COST) -> float:
    """Decimal digits of the fewest guesses that reach a value, by the cheapest way to cut it into patterns.

    Patterns are common words, dates, repeated characters, keyboard walks and single brute-forced characters.  A
    stretch of two or more patterns also pays for their number.  Costs from ``COST_LIMIT`` on are that limit: once
    every way on passes it, no later character can lower the cost.
    """
    lower = value.lower()
    if len(lower) != len(value):  # a few capitals have longer small forms
        lower = value
    reach = max(_LONGEST_WORD, _LONGEST_WALK)
    costs = {0: 0.0}
    for start in range(len(value)):
        here = costs.pop(start)
        if here < COST_LIMIT:
            for end, cost in _segments(value, lower, start, words):
                total = here + cost + (math.log10(2) if start and end - start > 1 else 0)
                costs[end] = min(costs.get(end, math.inf), total)
        else:
            costs[start + 1] = min(costs.get(start + 1, math.inf), here)
        if start > reach and min(costs.values()) >= COST_LIMIT:
            return COST_LIMIT
    return min(costs[len(value)], COST_LIMIT)


def fixed_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches per kind, without those whose value is too short."""
    found = []
    if ":" in text or "=" in text:
        found += [Span("assign", *m.span(), True) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [Span("access", *m.span(), True) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [Span("hex", *m.span(), True) for m in _HEX.finditer(text)]


def find(text: str | None, least_cost: float = LEAST_COST, words: dict[str, float] = _WORD_COST) -> list[Span]:
    """Fixed spans, and values in credential contexts that cost enough and touch none of them, by start and kind.

    ``words`` has the costs of the words that prose is made of; see ``common_words``.
    """
    if not text:
        return []
    found = fixed_spans(text)
    lower = text.lower()
    if any(stem in lower for stem in _CONTEXT_STEMS):
        taken = sorted((span.start, span.end) for span in found)
        at = reach = 0
        for match in _CONTEXT.finditer(text):
            start, end = match.span(1)
            end -= len(match[1]) - len(match[1].rstrip(".,;:!?)]}*#$%&|"))
            while at < len(taken) and taken[at][0] < end:
                reach = max(reach, taken[at][1])
                at += 1
            value = text[start:end]
            if reach <= start and len(value) >= 6 and guess_cost(value, words) >= least_cost:
                found.append(Span(ADDED, start, end, False))
    order = {kind: place for place, kind in enumerate((*KINDS, ADDED))}
    return sorted(found, key=lambda span: (span.start, order[span.kind]))


def find_column(text: str | Column, least_cost: float = LEAST_COST, words: dict[str, float] = _WORD_COST) -> Column:
    """All spans of every text, as an array by start and kind; empty for a null text."""

    @arrow_udf(marks.SPANS_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[span._asdict() for span in find(text.as_py(), least_cost, words)] for text in texts], marks.SPANS_ARROW)

    return spans.asNondeterministic()(text)


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    found = documents.select("doc_id", find_column("text", words=common_words(documents)).alias("found"))
    counts = [marks.count("found", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, marks.digest("found").alias("base_sha256"), marks.listing("found").alias("spans"))
