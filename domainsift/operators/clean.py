"""Operators over wide record tables (one column per field), for data read with a schema.

The profiling jobs work on per-document cell arrays; these are the same
steps for a table that is already flat: flatten nested structs, turn blank
cells into nulls, drop columns empty in every row, fill a flag, drop rows
left without features, label and stack classes, and align two classes'
columns. Each data-dependent step runs one aggregate and collects only
per-column results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domainsift.functions.text import is_blank


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def flatten_records(df: DataFrame, root: str | None = None, depth: int | None = None, drop_prefix: str = "_id") -> DataFrame:
    """Nested struct fields become dotted columns; arrays and maps stay whole.

    With ``root`` the record's fields are taken from that struct column and the
    prefix is dropped (``rdap.handle`` becomes ``handle``). ``depth`` limits how
    many struct levels are opened. Columns whose name starts with
    ``drop_prefix`` are left out.
    """

    def walk(dtype: T.DataType, path: list[str], level: int) -> list[tuple[list[str], Column]]:
        if isinstance(dtype, T.StructType) and (depth is None or level < depth):
            out = []
            for f in dtype.fields:
                if f.name.startswith(drop_prefix):
                    continue
                out.extend(walk(f.dataType, path + [f.name], level + 1))
            return out
        return [(path, F.col(".".join(_quoted(p) for p in path)))]

    if root is not None:
        fields = walk(df.schema[root].dataType, [root], 0)
        cols = [c.alias(".".join(p[1:])) for p, c in fields]
        keep = [F.col(_quoted(f.name)) for f in df.schema.fields if f.name != root and not f.name.startswith(drop_prefix)]
        return df.select(*keep, *cols)
    fields = walk(df.schema, [], 0)
    return df.select(*[c.alias(".".join(p)) for p, c in fields])


def blank_to_null(df: DataFrame) -> DataFrame:
    """White-space-only strings and empty arrays become null (top-level cells only)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(_quoted(f.name))
        if isinstance(f.dataType, T.StringType):
            c = F.when(~is_blank(c), c)
        elif isinstance(f.dataType, T.ArrayType):
            c = F.when(F.size(c) > 0, c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def empty_columns(df: DataFrame) -> list[str]:
    """Columns that are null in every row (one aggregate; one number per column is collected)."""
    counts = df.agg(*[F.count(F.col(_quoted(c))).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if counts[f"c{i}"] == 0]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    return df.drop(*empty_columns(df))


def fill_flag(df: DataFrame, col: str) -> DataFrame:
    """A missing flag becomes false."""
    return df.withColumn(col, F.coalesce(F.col(_quoted(col)).cast("boolean"), F.lit(False)))


def drop_featureless_rows(df: DataFrame, ignore: Sequence[str]) -> DataFrame:
    """Rows whose columns other than ``ignore`` are all null are removed."""
    features = [c for c in df.columns if c not in ignore]
    if not features:
        return df.limit(0)
    return df.filter(F.greatest(*[F.col(_quoted(c)).isNotNull().cast("int") for c in features]) == 1)


def label_and_union(parts: Sequence[tuple[DataFrame, int]], label: str = "label") -> DataFrame:
    """Add a constant label to each table and stack them by column name; absent columns become null."""
    labelled = [df.withColumn(label, F.lit(value).cast("tinyint")) for df, value in parts]
    out = labelled[0]
    for df in labelled[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def align_columns(left: DataFrame, right: DataFrame, trim: str | None) -> tuple[DataFrame, DataFrame, dict]:
    """Report shared and one-sided columns; drop the one-sided columns of ``trim`` ("left" or "right")."""
    lc, rc = set(left.columns), set(right.columns)
    report = {"both": sorted(lc & rc), "left_only": sorted(lc - rc), "right_only": sorted(rc - lc)}
    if trim == "left":
        left = left.drop(*report["left_only"])
    elif trim == "right":
        right = right.drop(*report["right_only"])
    return left, right, report
