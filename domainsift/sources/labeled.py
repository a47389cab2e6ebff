"""Labelled text tables as CSV folders: ``(text column, label)`` with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text column of a labelled table, by modality.
TEXT_COLUMN = {"domain": "domain_name", "rdap": "input_string", "dns": "input_string", "geo": "input_string"}

# Quoting that keeps commas, quotes, line breaks and literal words such as NA intact.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def text_column(modality: str) -> str:
    if modality not in TEXT_COLUMN:
        raise ValueError(f"unknown modality {modality!r}; expected one of {sorted(TEXT_COLUMN)}")
    return TEXT_COLUMN[modality]


# Rows of a file in a table written by position.
ROWS_PER_FILE = 250_000


def write_dataset(df: DataFrame, path: str, fmt: str = "csv", order_by: str | None = None, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a labelled table; with ``order_by``, a column of positions from 0, the files hold the rows in that order.

    Files are cut at fixed positions, so equal tables give files with equal bytes, on any cluster.
    """
    out = df
    if order_by:
        last = df.agg(F.max(order_by)).first()[0] or 0
        file = F.floor(F.col(order_by) / rows_per_file).cast("int")
        out = df.repartitionById(last // rows_per_file + 1, file).sortWithinPartitions(order_by).drop(order_by)
    writer = out.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_labeled_text(spark: SparkSession, path: str, modality: str, with_label: bool = True) -> DataFrame:
    """Read a labelled CSV folder as ``(text, label)``; text is kept exactly as written.

    Columns are picked by header name, so only the modality's text column and
    the label are kept. Words such as ``NA`` or ``null`` stay text; null and
    empty fields both read as null.
    """
    col = text_column(modality)
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    text = F.col(f"`{col}`")
    out = [F.when(text != "", text).alias("text")]
    if with_label:
        out.append(F.col("label").cast("tinyint").alias("label"))
    return df.select(*out)
