"""Column functions shared by the record serialisers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text format of one serialised record: "[CLS] f1 [SEP] f2 [SEP] ... fn [SEP]".
CLS = "[CLS]"
SEP = "[SEP]"
NA = "NA"


def normalize_domain(c: Column, strip: str = "charset") -> Column:
    """Lower-case a domain name and strip its leading ``www.``.

    ``strip="charset"`` removes every leading ``w`` and ``.`` character, so
    ``www.web.example`` becomes ``eb.example`` (the behaviour the training
    data was built with). ``strip="prefix"`` removes one literal ``www.``.
    """
    lowered = F.lower(c)
    if strip == "charset":
        return F.regexp_replace(lowered, r"^[w.]+", "")
    if strip == "prefix":
        return F.regexp_replace(lowered, r"^www\.", "")
    raise ValueError(f"unknown strip mode {strip!r}")


def or_na(c: Column) -> Column:
    """``c``, or the text ``NA`` when it is null."""
    return F.coalesce(c, F.lit(NA))


def field(name: str, value: Column) -> Column:
    """``"<name>: <value>"``, with ``NA`` for a null value."""
    return F.concat(F.lit(f"{name}: "), or_na(value))


def join_or_na(items: Column, sep: str = ", ") -> Column:
    """Join a string array; ``NA`` when it is null or empty."""
    return F.when(F.size(items) > 0, F.array_join(items, sep)).otherwise(F.lit(NA))


def record_text(fields: Sequence[Column]) -> Column:
    """``"[CLS] f1 [SEP] ... fn [SEP]"`` from already rendered fields."""
    return F.concat(F.lit(CLS + " "), F.concat_ws(f" {SEP} ", *fields), F.lit(" " + SEP))


def is_blank(c: Column) -> Column:
    """True for a string made only of white space (Unicode-aware), or empty."""
    return c.rlike(r"(?U)^\s*$")
