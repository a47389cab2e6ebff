"""Column functions over JSON document text.

Key order is meaningful in the exports (mail and name-server hosts, remarks,
entity roles), so objects whose order matters are parsed as ``map`` types,
which keep document order. Variants give value types but sort object keys,
so they are used only where order does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(doc: Column) -> Column:
    """True when the text is exactly one JSON object (nothing before or after).

    The strict parser ignores what follows a complete value, so the text is parsed inside a list
    and inside an object: a stray closing bracket or brace ends one of the two too early and
    leaves the other malformed. The element count rejects several values, the leading-brace test other
    types. Single quotes and keys repeated within one object are errors.
    """
    in_list = F.concat(F.lit("["), doc, F.lit("]"))
    in_object = F.concat(F.lit('{"d":'), doc, F.lit("}"))
    strict = F.try_parse_json(in_list).isNotNull() & F.try_parse_json(in_object).isNotNull()
    return F.coalesce(doc.rlike(r"^\s*\{") & (F.json_array_length(in_list) == 1) & strict, F.lit(False))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not share repeated subexpressions inside higher-order
    functions, so a value used several times in a lambda is bound this way.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def variant_type(v: Column) -> Column:
    """Upper-case type name of a variant: OBJECT, ARRAY, STRING, BOOLEAN, BIGINT, ..., VOID (JSON null)."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_variant_object(v: Column) -> Column:
    return v.isNotNull() & (variant_type(v) == "OBJECT")


def is_variant_array(v: Column) -> Column:
    return v.isNotNull() & (variant_type(v) == "ARRAY")


def is_variant_string(v: Column) -> Column:
    return v.isNotNull() & (variant_type(v) == "STRING")


def variant_is_null(v: Column) -> Column:
    """Absent (SQL null) or a JSON null."""
    return v.isNull() | F.is_variant_null(v)


def variant_string(v: Column) -> Column:
    """The string value of a variant holding a JSON string, else null."""
    return F.when(is_variant_string(v), F.try_variant_get(v, "$", "string"))


def scalar_json(v: Column) -> Column:
    """Compact JSON text of a variant (scalars keep their JSON spelling)."""
    return F.to_json(v)
