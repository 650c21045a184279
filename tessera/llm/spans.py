"""Marked spans of texts: their column type, counts, digests and replacement."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, base: boolean>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive); ``base`` if found by a fixed pattern, not by a model."""

    kind: str
    start: int
    end: int
    base: bool


def count(spans: str, kind: str) -> Column:
    """How many spans of a kind the fixed patterns found."""
    return F.size(F.filter(spans, lambda span: span.base & (span.kind == kind))).cast("long")


def listing(spans: str | Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")


def digest(spans: str) -> Column:
    """SHA-256 (lowercase hex) of the listing of the spans that fixed patterns found."""
    return F.sha2(listing(F.filter(spans, lambda span: span.base)), 256)


def replace(text: str, spans: list[Span]) -> str:
    """The text with each stretch of overlapping spans replaced by the first one's kind in angle brackets."""
    out, done = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= done:
            out += [text[done : span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])
