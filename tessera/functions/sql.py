"""Named SQL functions for ``spark.sql`` and ``selectExpr``, defined by SQL expressions.

The body is inlined into the calling plan, so the function runs inside
generated code instead of calling back into Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def register_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Create (or replace) a session function ``name(params) RETURNS returns RETURN body``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def _quote(text: str) -> str:
    """A Spark SQL string literal (backslash and quote escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_recode(spark: SparkSession, name: str, mapping: Mapping[str, int]) -> None:
    """A session function mapping category text to an integer code; unmapped values give null."""
    if not mapping:
        register_function(spark, name, "v STRING", "INT", "CAST(NULL AS INT)")
        return
    cases = " ".join(f"WHEN {_quote(k)} THEN {int(v)}" for k, v in mapping.items())
    register_function(spark, name, "v STRING", "INT", f"CASE v {cases} END")
