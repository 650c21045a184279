"""Typed reading of JSON text.

Casts and schema-driven parsers turn ``"69"`` and ``69.0`` into 69; these functions keep the type that the text wrote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column) -> Column:
    """The one JSON value of a text as a variant; null if the text is broken or holds anything else beside white space.

    Spark's parsers stop behind the first value.  The text is therefore read as the first element of an array whose last
    element, a digest of the text, can only be found there if nothing in the text ends the array or adds an element.
    """
    end = F.sha2(text, 256)
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))
    return F.when(F.try_variant_get(array, "$[1]", "string") == end, F.try_variant_get(array, "$[0]", "variant"))


def whole_number(value: Column, name: str) -> Column:
    """The member ``name`` of a JSON object if it was written as a whole number of 64 bits, else null."""
    path = f"$['{name}']"
    written = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(written == "BIGINT", F.try_variant_get(value, path, "bigint"))
