"""Reading JSON fields by their exact type.

``from_json`` converts between types (123 becomes '123', "NaN" a number) and
ignores text after the first value.  Here a text counts only as exactly one
JSON object, and a field only if it has the wanted JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A date and a time of day, with an optional zone.
ISO_TIME = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)?\s*$"


def json_object(text: Column, schema: str) -> Column:
    """The text's one JSON object, read by ``schema``; null for anything else.

    Fields whose type matters are ``variant`` there.  Inside brackets, text
    after the object is an error or a second element.
    """
    return _only(_objects(text, schema))


def with_json_object(rows: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """``rows`` with the :func:`json_object` of a text as the column ``name``, parsed once a row."""
    return computed_once(rows, name, _objects(text, schema)).withColumn(name, _only(F.col(name)))


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with the column ``name``, whose value is computed once a row.

    Spark copies the expression of an ordinary column into later filters, once
    for each mention, and would parse a text again for each.  It does not look
    through ``explode``.
    """
    return rows.select(*[c for c in rows.columns if c != name], F.explode(F.array(value)).alias(name))


def _objects(text: Column, schema: str) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", {"allowSingleQuotes": "false"})


def _only(objects: Column) -> Column:
    return F.when(F.size(objects) == 1, F.get(objects, F.lit(0)))


def number(value: Column) -> Column:
    """A JSON number (the token NaN included) as double, else null."""
    kind = F.schema_of_variant(value)
    return F.when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(value, "$", "double"))


def string(value: Column) -> Column:
    """A JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def iso_timestamp(text: Column) -> Column:
    """A full ISO-8601 date and time, read in the session's zone unless it names one; else null."""
    return F.when(text.rlike(ISO_TIME), text.try_cast("timestamp"))
