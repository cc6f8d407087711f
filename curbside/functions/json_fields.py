"""Strict JSON field checks on message payloads.

A payload is parsed once into a VARIANT.  Wrapping the text in ``[...]``
before parsing makes trailing content (a second object, garbage after the
closing brace) a parse failure, so "one complete JSON object" is checked
exactly.  Field types are read from the variant, so ``"5"`` is a string and
``5.0`` is not an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def payload_items(text: Column) -> Column:
    """The JSON values in ``text``, parsed as the items of one array; null if that fails."""
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")


def single_object(items: Column) -> Column:
    """The only item as a VARIANT if it is an object, else null."""
    first = F.get(items, F.lit(0))
    return F.when((F.size(items) == 1) & F.schema_of_variant(first).startswith("OBJECT"), first)


def field_type(obj: Column, name: str) -> Column:
    """Variant type name of one field ('BIGINT', 'STRING', 'VOID' for null...)."""
    return F.schema_of_variant(F.variant_get(obj, f"$.{name}", "variant"))


def is_integer(obj: Column, name: str) -> Column:
    return F.coalesce(field_type(obj, name).isin(*INTEGER_TYPES), F.lit(False))


def is_number(obj: Column, name: str) -> Column:
    t = field_type(obj, name)
    return F.coalesce(t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
                      F.lit(False))


def is_string(obj: Column, name: str) -> Column:
    return F.coalesce(field_type(obj, name) == "STRING", F.lit(False))


def is_boolean(obj: Column, name: str) -> Column:
    return F.coalesce(field_type(obj, name) == "BOOLEAN", F.lit(False))


def get(obj: Column, name: str, sql_type: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", sql_type)
