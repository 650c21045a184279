"""Catalog tables: databases, declared tables and overwrites through SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_table(spark: SparkSession, database: str, table: str, schema: StructType,
                 location: str | None = None, fmt: str = "parquet") -> None:
    """Declare a table with an explicit column list if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({_ddl_columns(schema)}) USING {fmt}{where}")


def overwrite_table(df: DataFrame, database: str, table: str) -> None:
    """Replace the whole content of a declared table (idempotent: never appends)."""
    view = f"_tessera_src_{database}_{table}"
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    df.sparkSession.sql(f"INSERT OVERWRITE TABLE `{database}`.`{table}` SELECT {cols} FROM `{view}`")
    df.sparkSession.catalog.dropTempView(view)


def query(spark: SparkSession, text: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of an SQL text that may name the given tables besides those of the catalog.

    The names hold while the text is analysed.  Views that the session had under them before are put back.
    """
    before = {name: spark.table(f"`{name}`") for name in tables if any(found.isTemporary for found in spark.catalog.listTables(pattern=name))}
    try:
        for name, rows in tables.items():
            rows.createOrReplaceTempView(name)
        return spark.sql(text)
    finally:
        for name in tables:
            if name in before:
                before[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the tables of one database."""
    return [t.name for t in spark.catalog.listTables(database)]


def save_table(df: DataFrame, name: str, mode: str = "overwrite") -> None:
    """Save a DataFrame as a catalog table."""
    df.write.mode(mode).saveAsTable(name)
