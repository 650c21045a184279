"""Where this application has already written a pipeline stage or a fitted model.

Pipeline stages (cleaned reviews, dictionaries, the split, similarities,
candidate lists) and fitted models are persisted datasets that downstream
jobs consume.  Within one Spark application, a job that needs a stage another
job already wrote for the same input files and settings reads it instead of
recomputing it.  A table's files count with their sizes and times of change, so
a replaced or extended table gets new stages.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_WRITTEN: dict[tuple, str] = {}


def _key(spark: SparkSession, parts: tuple) -> tuple:
    return (spark.sparkContext.applicationId,) + parts


def lookup(spark: SparkSession, *parts) -> str | None:
    """The path written for this key in this application, if any."""
    return _WRITTEN.get(_key(spark, parts))


def remember(spark: SparkSession, path: str, *parts) -> None:
    """Record that ``path`` holds the output for this key."""
    _WRITTEN[_key(spark, parts)] = path


def table_version(spark: SparkSession, path: str) -> int:
    """A number that changes when the files of a table change: their names, sizes and times of change."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)
    return hash(tuple(sorted((str(file.getPath()), file.getLen(), file.getModificationTime()) for file in files)))
