"""Fill-in-the-middle texts: a model learns to write what stands between a beginning and an end.

A text is cut at two random line borders into prefix, middle and suffix, which are written in another order behind
markers.  Both cuts are found in an indexable skip list over the text's lines.  Its lowest lane has one link per line;
each lane above has one link for every ``STEP`` links below it.  A link carries how many lines and how many code
points it spans, so that descending from the top lane turns a line's rank into a place in the text with at most
``STEP`` links read per lane.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.session import table_path

STEP = 16
MARKERS = ("<P>", "<S>", "<M>")  # before prefix, suffix and middle

REARRANGED_TEXTS_SQL = r"""
WITH drawn AS (
  SELECT doc_id, coalesce(text, '') AS text, sha256('7:' || doc_id) AS hex,
         regexp_extract_all(coalesce(text, ''), '[^\n]*\n|[^\n]+') AS lines
  FROM documents
), numbers AS (
  SELECT *, len(lines) AS n, ('0x' || hex[1:8])::BIGINT % (len(lines) + 1) AS one, ('0x' || hex[9:16])::BIGINT % (len(lines) + 1) AS other,
         CASE WHEN text = '' OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>') THEN 'plain'
              WHEN ('0x' || hex[25:32])::BIGINT % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
  FROM drawn
), parts AS (
  SELECT *, array_to_string(lines[1:least(one, other)], '') AS prefix,
         array_to_string(lines[least(one, other) + 1:greatest(one, other)], '') AS middle,
         array_to_string(lines[greatest(one, other) + 1:], '') AS suffix
  FROM numbers
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""


def line_widths(text: str) -> np.ndarray:
    """Code points of every line, line feeds included; a last line may lack one."""
    widths = np.array([len(line) + 1 for line in text.split("\n")], np.int64)
    widths[-1] -= 1
    return widths if widths[-1] else widths[:-1]


def skip_list(widths: np.ndarray) -> list[np.ndarray]:
    """The lanes over units of these widths, top first; each link has its units and its code points."""
    lanes = [np.column_stack([np.ones_like(widths), widths])]
    while len(lanes[-1]) > STEP:
        lanes.append(np.add.reduceat(lanes[-1], np.arange(0, len(lanes[-1]), STEP)))
    return lanes[::-1]


def place(lanes: list[np.ndarray], rank: int) -> int:
    """Code points before the unit of a rank; the rank after the last unit gives the whole length."""
    link = units = points = 0
    for lane in lanes:
        link *= STEP
        while link < len(lane) and units + lane[link, 0] <= rank:
            units, points, link = units + int(lane[link, 0]), points + int(lane[link, 1]), link + 1
    return points


_PLACES = StructType([StructField(name, LongType()) for name in ("lines", "first", "second")])


@F.pandas_udf(_PLACES)
def _cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """How many lines a text has, and the places of the two cuts that two random numbers choose."""
    found = []
    for text, *draws in zip(texts, one, other):
        widths = line_widths(text)
        lanes = skip_list(widths)
        found.append((len(widths), *sorted(place(lanes, draw % (len(widths) + 1)) for draw in draws)))
    return pd.DataFrame(found, columns=_PLACES.names, dtype="int64")


def rearrange(text: Column, key: Column, seed: int = 7, percent: int = 100, suffix_first: int = 50, markers: tuple[str, str, str] = MARKERS) -> Column:
    """A struct of ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and the new text, ``output``.

    ``key`` and ``seed`` fix all choices: ``percent`` of the texts are rearranged, and of these ``suffix_first`` percent
    take the form ``spm`` (suffix, prefix, middle), the rest ``psm``.  All others are ``plain`` and stay as they are, as do
    empty texts and those that hold a marker; they have no ``prefix_chars`` and ``middle_chars``.  A null text is empty, a
    null key counts as empty text.  No marker may end as another one begins.
    """
    text = F.coalesce(text, F.lit(""))
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digits, 8 * part + 1, 8), 16, 10).cast("long") for part in range(4)]
    cuts = _cuts(text, draws[0], draws[1])
    first, second = cuts["first"], cuts["second"]

    plain = (text == "") | (draws[2] % 100 >= percent)
    for marker in markers:
        plain |= text.contains(marker)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    before_prefix, before_suffix, before_middle = map(F.lit, markers)
    prefix = F.concat(before_prefix, F.substring(text, F.lit(1), first.cast("int")))
    middle = F.concat(before_middle, F.substring(text, (first + 1).cast("int"), (second - first).cast("int")))
    suffix = F.concat(before_suffix, F.substring(text, (second + 1).cast("int"), F.length(text)))
    output = F.when(form == "plain", text).when(form == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    return F.struct(
        cuts["lines"].alias("n"), form.alias("form"), F.when(~plain, first).alias("prefix_chars"), F.when(~plain, second - first).alias("middle_chars"), output.alias("output")
    )


def restore(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that :func:`rearrange` was given."""
    parts = F.split(output, "|".join(map(re.escape, markers)), -1)  # the first part, before any marker, is empty
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))


def rearranged_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, form and cut places of every document, with digests of the new text and of the one restored from it."""
    found = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", rearrange(F.col("text"), F.col("doc_id")).alias("new"))
    restored = restore(F.col("new.output"), F.col("new.form"))
    return found.select("doc_id", "new.n", "new.form", "new.prefix_chars", "new.middle_chars", F.sha2("new.output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
