"""Declared schemas written as ``"name type, name type"`` column lists.

Building ``StructType`` objects directly keeps module import free of a
running session (``StructType.fromDDL`` needs one).
"""

from __future__ import annotations

from pyspark.sql import types as T

_SIMPLE = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "float": T.FloatType(), "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    name = name.strip().lower()
    if name.startswith("array<") and name.endswith(">"):
        return T.ArrayType(_type(name[6:-1]))
    return _SIMPLE[name]


def columns(spec: str) -> T.StructType:
    """A ``StructType`` from a flat column list such as ``"user int, items array<int>"``."""
    fields = []
    for part in spec.split(","):
        name, kind = part.strip().split(None, 1)
        fields.append(T.StructField(name, _type(kind), True))
    return T.StructType(fields)
