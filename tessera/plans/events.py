"""Product events: typed columns from the JSON text that each event carries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.json import whole_json, whole_number
from tessera.schemas import columns
from tessera.session import run_dir
from tessera.sources.files import read_checked, read_table, write_checked

EVENTS_SCHEMA = columns("event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string")
PARSED_SCHEMA = columns("event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, k bigint")


def parse_props(events: DataFrame) -> DataFrame:
    """Events with ``k``, the whole number of that name in ``props``; null where ``props`` does not fit.

    ``props`` fits if it is one JSON object with a member ``k`` written as a whole number: ``{"k": 69}`` gives 69,
    ``{"k": "69"}``, ``{"k": 69.0}`` and ``{"K": 69}`` give null.
    """
    return events.withColumn("_props", whole_json(F.col("props"))).withColumn("k", whole_number(F.col("_props"), "k")).drop("_props")


PARSE_PROPS_SQL = """
SELECT event_id, ts, user_id, event_type, value, TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) AS k
FROM events WHERE json_valid(props) AND json_type(props) = 'OBJECT' AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
"""


def write_parsed(events: DataFrame, path: str) -> None:
    """Write events in one pass: typed ones apart from those whose ``props`` does not fit, which keep all their columns."""
    write_checked(parse_props(events), F.col("k").isNotNull(), path)


def parse_props_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Events with the number in their JSON text as a column; the others lie in the quarantine folder beside them."""
    out = f"{run_dir(spark, 'events_parse_props', output_dir)}/events"
    write_parsed(read_table(spark, tables_dir, "events", EVENTS_SCHEMA), out)
    return read_checked(spark, out, PARSED_SCHEMA)
