"""Matching domain names across lists and exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainsift.operators.serialize import strip_ws


def matching_name(name: Column) -> Column:
    """The name as it is compared: trimmed, in lower case, without one leading ``www.`` and one trailing dot; null if nothing is left."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(strip_ws(name)), r"^www\.", ""), r"\.\z", "")
    return F.when(plain != "", plain)


def one_slip_apart(a: Column, b: Column) -> Column:
    """True if one character inserted, deleted or replaced, or two neighbours swapped, make ``a`` into ``b``."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: b == F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))
    ))
    distance = F.levenshtein(a, b)
    return F.when(distance == 2, (F.length(a) == F.length(b)) & swapped).otherwise(distance == 1)


def lookalikes(suspects: DataFrame, genuine: DataFrame) -> DataFrame:
    """(suspect, genuine) for all pairs of distinct names, one column each, that are one slip apart.

    Two such names are equal once the right character is taken out of one or both, so names meet by the hashes of all that is
    left when one character goes, or none. Few names can share such a rest: no more than it has places and the
    alphabet letters.
    """

    def rests(names: DataFrame, column: str) -> DataFrame:
        name = F.col(names.columns[0])
        less = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.xxhash64(
            F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
        ))
        keys = F.array_distinct(F.concat(F.array(F.xxhash64(name)), less))
        return names.select(name.alias(column), F.explode(keys).alias("rest"))

    met = rests(suspects, "suspect").join(rests(genuine, "genuine"), "rest").filter(one_slip_apart(F.col("suspect"), F.col("genuine")))
    return met.select("suspect", "genuine").distinct()


def latest_before(events: DataFrame, name: str, at: str, records: DataFrame, facts: str) -> DataFrame:
    """Add the struct ``facts`` of the latest record with the same ``name`` that is not later than ``at``.

    ``records`` has ``name`` and ``facts``, whose first field is its time and whose next ones settle ties. Records are
    gathered to one row per name first, so however often a name is listed, its rows can be spread over many tasks. Null if there is none.
    """
    time = records.schema[facts].dataType.names[0]
    history = records.filter(F.col(name).isNotNull()).groupBy(name).agg(F.collect_list(facts).alias("__history"))
    earlier = F.filter("__history", lambda r: r[time] <= F.col(at))
    return events.join(history, name, "left").withColumn(facts, F.array_max(earlier)).drop("__history")
