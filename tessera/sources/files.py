"""File readers and writers: Parquet tables, text lines, JSON, CSV, tuple text
and Hadoop sequence files.

Writers return the rows read back from what they wrote, with an explicit
schema, so a job's result is the persisted data rather than a second run of
its plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read one Parquet table; a declared schema pins types and prunes columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``)."""
    return spark.read.text(path)


def write_lines(df: DataFrame, path: str, columns: list[str] | None = None, sep: str = ",",
                files: int | None = None, mode: str = "overwrite") -> None:
    """Write the joined fields of each row as text lines; a null is an empty field."""
    cols = columns or df.columns
    out = df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("value"))
    if files:
        out = out.coalesce(files)
    out.write.mode(mode).text(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                   header: bool = False, mode: str = "FAILFAST") -> DataFrame:
    """Delimited text with fields cast by position to a declared schema.

    Quotes carry no meaning (every character is data); ``header`` skips the
    first line of each file; ``mode`` decides what a malformed line does.
    """
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("quote", "").option("mode", mode).csv(path))


def write_quoted(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Delimited text with a header line per file, quoted only where needed.

    A null is an empty field and an empty text is ``""``; a quote inside a field is doubled.
    """
    (df.write.mode(mode).option("sep", sep).option("header", True).option("escape", '"')
       .option("nullValue", "").option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_quoted(spark: SparkSession, path: str, schema: StructType, sep: str = ",", line_breaks: bool = False) -> DataFrame:
    """Delimited text as :func:`write_quoted` writes it, with fields cast to a declared schema.

    The first line of each file is its header, which must name the columns in order.  ``line_breaks`` allows them inside
    quoted fields; each file is then read by one task, otherwise large files are split.
    """
    unwritten = uuid.uuid4().hex  # Spark puts it in place of empty fields; no text is equal to it, so ``""`` stays text
    return (spark.read.schema(schema).option("sep", sep).option("header", True).option("enforceSchema", False)
            .option("escape", '"').option("nullValue", unwritten).option("emptyValue", "").option("multiLine", line_breaks)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").csv(path))


def tuple_text(*cols: Column | str) -> Column:
    """Render fields as one ``(a,b,c)`` line, the format passed between pipeline stages; a null is an empty field."""
    fields = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *[F.coalesce(field, F.lit("")) for field in fields]), F.lit(")"))


def write_tuples(df: DataFrame, path: str, columns: list[str], mode: str = "overwrite") -> None:
    """Write rows as ``(a,b,c)`` text lines."""
    df.select(tuple_text(*columns).alias("value")).write.mode(mode).text(path)


def read_tuples(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``(a,b,c)`` text lines back into typed columns."""
    ddl = schema if isinstance(schema, str) else schema.simpleString()[len("struct<"):-1].replace(":", " ")
    lines = spark.read.text(path)
    body = F.regexp_replace(F.col("value"), r"^\(|\)$", "")
    parsed = lines.select(F.from_csv(body, ddl, {"sep": ",", "mode": "FAILFAST"}).alias("r"))
    return parsed.select("r.*")


def write_single_json(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Write a small, bounded result as one JSON-lines file, replacing earlier output.

    Only used for reports whose size is bounded by a top-k or a code prefix,
    so one writer task is enough.
    """
    df.coalesce(1).write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(schema or df.schema).json(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON lines, one file per partition."""
    df.write.mode(mode).json(path)


# With every field quoted, a null and an empty string would both be written as "";
# nulls are therefore written as a field holding only the NUL character.
# A text of NUL characters alone gets one more, which reading takes away.
CSV_NULL = "\u0000"


def _only_nuls(name: str) -> Column:
    return (F.col(f"`{name}`") != "") & (F.btrim(F.col(f"`{name}`"), F.lit(CSV_NULL)) == "")


def _texts(schema: StructType) -> list[str]:
    return [field.name for field in schema.fields if isinstance(field.dataType, StringType)]


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = 200_000) -> None:
    """Quoted CSV with a header; values are written exactly, blanks included.

    A file that may hold line breaks inside values is read by one task, so no file gets more than ``rows_per_file`` rows.
    """
    longer = {name: F.when(_only_nuls(name), F.concat(F.col(f"`{name}`"), F.lit(CSV_NULL))).otherwise(F.col(f"`{name}`")) for name in _texts(df.schema)}
    (df.withColumns(longer).write.mode(mode)
       .option("header", True)
       .option("quoteAll", True)
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("nullValue", CSV_NULL)
       .option("maxRecordsPerFile", rows_per_file)
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read quoted CSV written by :func:`write_csv` with a declared schema.

    Fields holding only the NUL character are nulls; empty fields are empty
    strings.  ``multiLine`` keeps values with embedded line breaks whole.
    """
    rows = (spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("nullValue", CSV_NULL)
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))
    shorter = {name: F.when(_only_nuls(name), F.substr(F.col(f"`{name}`"), F.lit(2))).otherwise(F.col(f"`{name}`")) for name in _texts(schema)}
    return rows.withColumns(shorter)


def write_checked(rows: DataFrame, ok: Column, path: str) -> None:
    """Write rows in one pass: those where ``ok`` holds under ``status=parsed``, the rest under
    ``status=quarantine``.  Read one side back with :func:`read_checked`.
    """
    (rows.withColumn("status", F.when(ok, F.lit("parsed")).otherwise(F.lit("quarantine")))
         .write.mode("overwrite").partitionBy("status").parquet(path))


def read_checked(spark: SparkSession, path: str, schema: StructType, status: str = "parsed") -> DataFrame:
    """One side of :func:`write_checked`'s output (empty when no row had that status)."""
    full = StructType(schema.fields + [StructField("status", StringType(), True)])
    return spark.read.schema(full).parquet(path).where(F.col("status") == status).drop("status")


def write_sequence(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write (text key, integer value) pairs as a Hadoop sequence file.

    Sequence files are a Hadoop record format with no DataFrame writer, so
    the pairs go through the RDD API; each task writes its own part.
    """
    (df.select(key, value).rdd
       .map(lambda row: (row[0], int(row[1])))
       .saveAsSequenceFile(path))


def read_sequence(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read (text, int) pairs written by :func:`write_sequence`."""
    pairs = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.IntWritable")
    return spark.createDataFrame(pairs, f"{key} string, {value} int")
