"""Training-set jobs: raw exports and lists in, shuffled ``(text, label)`` tables out.

Each ``build_*`` function is a lazy DataFrame job. The ``*_training_set``
query functions read the input tables from a data folder, run the job,
store the result once in the shared folder and export it as CSV in
position order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainsift.operators.ranking import DEFAULT_SEED
from domainsift.operators.sampling import balance_classes, sample_per_group, shuffle
from domainsift.operators.serialize import geo_text
from domainsift.session import materialize, new_output_path
from domainsift.sources.labeled import write_dataset
from domainsift.tables import read_table

BENIGN_FEEDS = ("benign_a", "benign_b")
DOMAIN_TASKS = ("dga", "malware", "phishing")
RECORD_TASKS = ("malware", "phishing")

# Lines drawn from each list for a bare-name training set.
DOMAIN_QUOTAS = {"task": 100_000, "benign_a": 50_000, "benign_b": 50_000}


def label_by_source(df: DataFrame, source_col: str, task: str, benign: str = "benign") -> DataFrame:
    """Keep rows of the benign source (label 0) and the task's source (label 1)."""
    return df.filter(F.col(source_col).isin(benign, task)).withColumn(
        "label", F.when(F.col(source_col) == task, F.lit(1)).otherwise(F.lit(0)).cast("tinyint")
    )


def build_geo_dataset(geo_docs: DataFrame, task: str, seed: int = DEFAULT_SEED, strip: str = "charset") -> DataFrame:
    """Serialise geolocation records, label them, balance the classes and shuffle.

    Returns ``line_no, input_string, label, position`` with ``position`` a
    permutation of ``0 .. 2m-1``, ``m`` the smaller class size.
    """
    if task not in RECORD_TASKS:
        raise ValueError(f"unknown task {task!r}")
    labelled = label_by_source(geo_docs, "source", task).select(
        "line_no", geo_text(F.col("domain_name"), F.col("ip_data"), strip).alias("input_string"), "label"
    )
    balanced = balance_classes(labelled, "label", "line_no", seed)
    return shuffle(balanced, "line_no", seed).select("line_no", "input_string", "label", "position")


def build_domain_dataset(
    feed_entries: DataFrame, task: str, quotas: dict | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bare-name training set: fixed quotas of the task's list and both benign lists, shuffled.

    Names are copied unchanged (case, spaces, nulls and repeats kept).
    Returns ``line_no, domain_name, label, position``.
    """
    if task not in DOMAIN_TASKS:
        raise ValueError(f"unknown task {task!r}")
    q = dict(DOMAIN_QUOTAS if quotas is None else quotas)
    per_feed = {task: q.pop("task")}
    per_feed.update(q)
    chosen = sample_per_group(feed_entries.select("line_no", "feed", "domain_name"), per_feed, "feed", "line_no", seed)
    labelled = chosen.withColumn("label", F.when(F.col("feed") == task, F.lit(1)).otherwise(F.lit(0)).cast("tinyint"))
    return shuffle(labelled, "line_no", seed).select("line_no", "domain_name", "label", "position")


def export_training_set(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Store ``df`` in the shared folder, export ``(text_col, label)`` as CSV in position order."""
    stored = materialize(df, name)
    write_dataset(stored.select(text_col, "label", "position"), new_output_path(stored.sparkSession, name + "_csv"),
                  "csv", order_by="position")
    return stored


# ----------------------------------------------------------------- queries


def build_geo_training_set(spark: SparkSession, data_dir: str, task: str = "malware") -> DataFrame:
    """Balanced, shuffled geolocation training set for one task, exported as CSV."""
    df = build_geo_dataset(read_table(spark, data_dir, "geo_docs"), task)
    return export_training_set(df, "input_string", f"geo_training_set_{task}")


def build_domain_training_set(spark: SparkSession, data_dir: str, task: str = "dga") -> DataFrame:
    """Shuffled bare-name training set for one task, exported as CSV."""
    df = build_domain_dataset(read_table(spark, data_dir, "feed_entries"), task)
    return export_training_set(df, "domain_name", f"domain_training_set_{task}")


def render_geo_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialised text of every geolocation record: ``line_no, text``."""
    geo = read_table(spark, data_dir, "geo_docs")
    return geo.select("line_no", geo_text(F.col("domain_name"), F.col("ip_data")).alias("text"))


# ------------------------------------------ the same results as DuckDB SQL, for tests


def _duck_join_or_na(values: str) -> str:
    return f"coalesce(nullif(array_to_string(list_sort(list_distinct(list_filter({values}, lambda v: v IS NOT NULL AND v <> '' AND v <> 'NA'))), ', '), ''), 'NA')"


GEO_TEXT_EXPR_SQL = (
    "'[CLS] domain: ' || coalesce(regexp_replace(lower(domain_name), '^[w.]+', ''), 'NA')"
    " || ' [SEP] ip_count: ' || CAST(len(coalesce(ip_data, [])) AS VARCHAR)"
    " || ' [SEP] countries: ' || "
    + _duck_join_or_na(
        "list_transform(coalesce(ip_data, []), lambda e: CASE WHEN e.geo.country IS NULL OR e.geo.country = ''"
        " THEN e.geo.country_code ELSE e.geo.country END)"
    )
    + " || ' [SEP] regions: ' || "
    + _duck_join_or_na("list_transform(coalesce(ip_data, []), lambda e: e.geo.region)")
    + " || ' [SEP] cities: ' || "
    + _duck_join_or_na("list_transform(coalesce(ip_data, []), lambda e: e.geo.city)")
    + " || ' [SEP] timezones: ' || "
    + _duck_join_or_na("list_transform(coalesce(ip_data, []), lambda e: e.geo.timezone)")
    + " || ' [SEP]'"
)

# Serialised text of every geolocation record.
GEO_TEXT_SQL = f"SELECT line_no, {GEO_TEXT_EXPR_SQL} AS text FROM geo_docs"

# Balanced, shuffled geolocation training set for the malware task (seed 42).
GEO_TRAINING_SET_SQL = f"""
WITH labelled AS (
  SELECT line_no, {GEO_TEXT_EXPR_SQL} AS input_string,
         CAST(CASE WHEN source = 'malware' THEN 1 ELSE 0 END AS TINYINT) AS label
  FROM geo_docs WHERE source IN ('benign', 'malware')
), sizes AS (
  SELECT least(count(*) FILTER (WHERE label = 0), count(*) FILTER (WHERE label = 1)) AS m FROM labelled
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:balance:' || CAST(line_no AS VARCHAR)), line_no) AS r
  FROM labelled
)
SELECT line_no, input_string, label,
       CAST(row_number() OVER (ORDER BY md5('42:shuffle:' || CAST(line_no AS VARCHAR)), line_no) - 1 AS BIGINT) AS position
FROM ranked, sizes WHERE r <= sizes.m
"""

# Shuffled bare-name training set for the dga task (seed 42).
DOMAIN_TRAINING_SET_SQL = """
WITH ranked AS (
  SELECT line_no, feed, domain_name,
         row_number() OVER (PARTITION BY feed ORDER BY md5('42:sample:' || CAST(line_no AS VARCHAR)), line_no) AS r
  FROM feed_entries WHERE feed IN ('dga', 'benign_a', 'benign_b')
)
SELECT line_no, domain_name, CAST(CASE WHEN feed = 'dga' THEN 1 ELSE 0 END AS TINYINT) AS label,
       CAST(row_number() OVER (ORDER BY md5('42:shuffle:' || CAST(line_no AS VARCHAR)), line_no) - 1 AS BIGINT) AS position
FROM ranked WHERE r <= CASE WHEN feed = 'dga' THEN 100000 ELSE 50000 END
"""
