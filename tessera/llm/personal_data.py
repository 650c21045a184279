"""Personal data in texts: fixed patterns, and boosted trees over looser candidates.

Four kinds are found by fixed patterns with their own checks: e-mail and IP addresses, payment cards and
international phone numbers.  Beside them, high-recall generators propose every stretch that looks at all like one
of these, overlaps included.  Boosted trees score a candidate by its format and the characters around it.  They learn
from all documents: what the fixed patterns found is rewritten in its own place in the looser forms that people also
use, and told apart from the candidates that are nothing of the kind.
What scores above the threshold of its kind, calibrated on documents that the trees did not learn from, is added:
cards with a mistyped digit, phone numbers without a country code, written-out addresses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm import spans as marks
from tessera.llm import trees
from tessera.llm.spans import Span
from tessera.session import table_path

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95
MOST_LOOSE = 50  # times that a loose form may be more common than the strict one it is learned from

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]|[(\[]at[)\]]")

_LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|[(\[]at[)\]]) ?[\w-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,63}+){1,8}"),
    "ip": re.compile(r"(?<![0-9])[0-9]{1,3}+(?:[.:-][0-9]{1,3}+){3}"),
    "card": re.compile(r"(?<![0-9])[0-9]{1,19}+(?:[ .-][0-9]{1,19}+){0,7}"),
    "phone": re.compile(r"(?<![0-9])(?:\+[ (]{0,2}|\()?[0-9]{1,15}+(?:[ ()./-]{1,3}[0-9]{1,15}+){0,7}"),
}
_LEAST_DIGITS = {"email": 0, "ip": 4, "card": 12, "phone": 7}


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(digit), 10)) for digit in even)) % 10 == 0


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def fixed_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches per kind that pass the kind's check, by kind and start.

    Time is linear in the length of the text, whatever it holds.
    """
    found, at, done = [], text.find("@"), 0
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL_PART))
        match = _DOMAIN.match(text, at) if start < at else None
        done = match.end() if match else at + 1
        if match:
            found.append(Span("email", start, match.end(), True))
        at = text.find("@", done)
    found += [Span("ip", *m.span(), True) for m in _IP.finditer(text) if all(_at_most_255(part) for part in m[0].split("."))]
    found += [Span("card", *m.span(), True) for m in _CARD.finditer(text) if 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits)]
    if "+" in text:
        found += [Span("phone", *m.span(), True) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def candidates(text: str) -> list[Span]:
    """Everything that looks like personal data, overlaps between kinds included."""
    return [Span(kind, *m.span(), False) for kind, pattern in _LOOSE.items() for m in pattern.finditer(text) if len(_digits(m[0])) >= _LEAST_DIGITS[kind]]


def _free(text: str, fixed: list[Span]) -> list[Span]:
    """The candidates that touch no fixed span."""
    taken = np.array(sorted((span.start, span.end) for span in fixed)).reshape(-1, 2)
    reach = np.maximum.accumulate(taken[:, 1]) if len(taken) else taken[:, 1]
    free = []
    for span in candidates(text):
        before = int(np.searchsorted(taken[:, 0], span.end))  # fixed spans that start before this one ends
        if not before or reach[before - 1] <= span.start:
            free.append(span)
    return free


def loose_forms(kind: str, found: str) -> list[str]:
    """What a fixed match looks like in forms that the fixed patterns do not take."""
    groups = re.findall("[0-9]+", found)
    if kind == "email":
        name, domain = found.split("@")
        return [name + at + domain.replace(".", dot) for at, dot in ((" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."))]
    if kind == "ip":
        return ["-".join(groups)]
    if kind == "card":
        return [found[:-1] + str((int(found[-1]) + 1) % 10)]  # a mistyped digit
    if len(groups) < 3 or sum(map(len, groups[1:])) < 8:  # without its country code, a plain run of digits may be anything
        return []
    return [found[1 + len(groups[0]) :].lstrip(" .-)"), "-".join(groups[1:]), found[1:]]


def _rewritten(text: str, span: Span) -> Iterator[tuple[str, Span]]:
    """The surroundings of a fixed span with its loose forms in its place, and the candidate that each form is there."""
    before, after = text[max(0, span.start - 99) : span.start], text[span.end : span.end + 99]
    for form in loose_forms(span.kind, text[span.start : span.end]):
        own = Span(span.kind, len(before), len(before) + len(form), False)
        if own in candidates(around := before + form + after):
            yield around, own


def _shape(text: str, span: Span) -> str | None:
    """The format of a phone number or written-out address; numbers of the other kinds have none of their own."""
    if span.kind not in ("phone", "email"):
        return None
    return span.kind + re.sub(r"[\w%+-]+" if span.kind == "email" else "[0-9]", "0", text[span.start : span.end])


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate: its kind, characters, groups of digits, and neighbours."""
    inside, before, after = text[span.start : span.end], text[max(0, span.start - 24) : span.start], text[span.end : span.end + 24]
    groups = [len(group) for group in re.findall("[0-9]+", inside)] or [0]
    return [
        float(value)
        for value in (
            KINDS.index(span.kind), len(inside), sum(groups), len(groups), max(groups), min(groups), groups[-1],
            sum(map(str.isalpha, inside)), inside.count("."), inside.count("-"), inside.count(" "), "+" in inside, "(" in inside, "@" in inside,
            before[-1:].isalnum(), after[:1].isalnum(), before[-1:] in "\"'=/", sum(map(str.isdigit, before + after)), ":" in before,
        )
    ]


@dataclass
class PersonalDataModel:
    """Boosted trees, and the least margin per kind that selects a candidate; without trees nothing is added."""

    ensemble: list[list[trees.Leaf]] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)


def find(text: str | None, model: PersonalDataModel) -> list[Span]:
    """The spans of fixed patterns, and the selected candidates that touch none of them, by kind and start."""
    if not text or not _ANY.search(text):
        return []
    found = fixed_spans(text)
    if model.thresholds:
        free = _free(text, found)
        if free:
            scores = trees.margins(model.ensemble, np.array([features(text, span) for span in free]))
            found += [span for span, score in zip(free, scores) if score >= model.thresholds.get(span.kind, np.inf)]
    return sorted(found, key=lambda span: (KINDS.index(span.kind), span.start))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewritten fixed matches, labelled 1, and the candidates that the fixed patterns leave, labelled 0."""
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            if text and _ANY.search(text):
                fixed = fixed_spans(text)
                found = [(around, own, 1.0) for span in fixed for around, own in _rewritten(text, span)] + [(text, own, 0.0) for own in _free(text, fixed)]
                rows += [(doc_id, features(around, own), label, _shape(around, own)) for around, own, label in found]
        columns = list(zip(*rows)) or [(), (), (), ()]
        types = (pa.int64(), pa.list_(pa.float64()), pa.float64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(column, own) for column, own in zip(columns, types)], ["doc_id", "values", "label", "shape"])


def fit(documents: DataFrame, precision: float = PRECISION) -> PersonalDataModel:
    """Learn from the candidates of all documents that have an id.

    A third of the documents calibrates: a kind's threshold is the least margin from which on ``precision`` of the candidates
    are right.  Candidates in the shape of a rewritten phone number or address are most likely such themselves: they
    count neither as right nor as wrong, unless they are too many for that, as dates are.  Without both right and wrong
    candidates to learn from, the model adds nothing.
    """
    rows = documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(_examples, "doc_id long, values array<double>, label double, shape string").persist()
    shapes = rows.groupBy("shape").agg(F.sum("label").alias("right"), F.sum(1 - F.col("label")).alias("open")).where(F.col("right") * MOST_LOOSE >= F.col("open")).where("right > 0")
    examples = rows
    rows = rows.where("label = 1").unionByName(rows.where("label = 0").join(shapes.select("shape"), "shape", "left_anti"))
    rows = rows.withColumns({"calibrates": F.xxhash64("doc_id", F.lit("calibrate")) % 3 == 0, "features": array_to_vector("values")}).persist()
    learned = rows.where(~F.col("calibrates"))
    if learned.select("label").distinct().count() < 2:
        rows.unpersist()
        examples.unpersist()
        return PersonalDataModel()
    ensemble = trees.leaves(GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(learned))

    @arrow_udf("double")
    def margin(values: pa.Array) -> pa.Array:
        return pa.array(trees.margins(ensemble, np.array(values.to_pylist())))

    scored = rows.where("calibrates").select(F.col("values")[0].cast("int").alias("kind"), "label", F.round(margin("values"), 3).alias("margin"))
    steps = scored.groupBy("kind", "margin").agg(F.count("*").alias("n"), F.sum("label").alias("right")).orderBy("kind", F.desc("margin")).collect()
    rows.unpersist()
    examples.unpersist()
    thresholds: dict[str, float] = {}
    for code, kind in enumerate(KINDS):
        total = right = 0.0
        for step in (step for step in steps if step.kind == code):
            total, right = total + step.n, right + step.right
            if right >= precision * total and step.margin > 0:
                thresholds[kind] = step.margin - 5e-4
    return PersonalDataModel(ensemble, thresholds)


def find_column(text: str | Column, model: PersonalDataModel) -> Column:
    """All spans of every text, as an array by kind and start; empty for a null text."""

    @arrow_udf(marks.SPANS_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[span._asdict() for span in find(text.as_py(), model)] for text in texts], marks.SPANS_ARROW)

    return spans.asNondeterministic()(text)


def redact(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """The documents with every span in ``text`` replaced by its kind in angle brackets; null texts stay null."""

    @arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([text and marks.replace(text, find(text, model)) for text in (value.as_py() for value in texts)], pa.string())

    return documents.withColumn("text", redacted("text"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    found = documents.select("doc_id", find_column("text", fit(documents)).alias("found"))
    counts = [marks.count("found", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, marks.digest("found").alias("base_sha256"), marks.listing("found").alias("spans"))
