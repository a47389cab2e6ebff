"""Missing-value profiling of parsed RDAP and DNS documents.

Every document becomes an array of *cells* ``(column, missing, value)`` by a
narrow projection: RDAP cells are the leaf paths under ``rdap`` (objects are
descended, lists are leaves) plus ``domain_name``; DNS cells are the members
of ``dns`` kept whole plus ``domain_name``. A column absent from a document
has no cell and counts as missing.

All profiles derive from one aggregate of the exploded cells keyed by
``(column, source)``; its size is bounded by the number of distinct columns,
so only per-column statistics are ever collected to pick columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domainsift.functions.jsondoc import variant_type
from domainsift.functions.stats import CHI2_CRITICAL_1DF_05, chi_square_p, cohens_h, yates_chi_square
from domainsift.operators.rdap_docs import flattened_cells

SOURCES = ("benign", "malware", "phishing")
TASKS = ("malware", "phishing")
BENIGN = "benign"
MISSING_THRESHOLD = 0.70

CELL_TYPE = "array<struct<column: string, vtype: string, raw: string>>"


def _cell(column: Column, vtype: Column, raw: Column) -> Column:
    return F.struct(column.alias("column"), vtype.alias("vtype"), raw.alias("raw"))


def _top_cells(root: str) -> Column:
    raw_map = F.col(f"raw.{root}")
    types = F.map_values(F.col(f"types.{root}"))
    return F.zip_with(F.map_entries(raw_map), types, lambda e, v: _cell(e["key"], variant_type(v), e["value"]))


def _domain_cell() -> Column:
    return _cell(F.lit("domain_name"), variant_type(F.col("types.domain_name")), F.col("raw.domain_name"))


def rdap_cells(parsed: DataFrame, doc: str = "doc") -> DataFrame:
    """Add ``cells``: ``domain_name`` and every leaf path under ``rdap``, at any depth.

    A cell is missing when null, a blank string or an empty list. Paths with a
    part starting with ``_id`` are left out.
    """
    return parsed.withColumn("cells", flattened_cells(F.col(doc)))


def dns_cells(parsed: DataFrame) -> DataFrame:
    """Add ``cells``: ``domain_name`` and every member of ``dns`` kept whole; missing means null."""

    def finish(c: Column) -> Column:
        quoted = F.to_json(F.array(c["raw"]))
        value = F.when(c["vtype"] == "STRING", quoted.substr(F.lit(2), F.length(quoted) - 2)).otherwise(c["raw"])
        missing = c["vtype"].isNull() | (c["vtype"] == "VOID")
        return F.struct(c["column"].alias("column"), missing.alias("missing"), value.alias("value"))

    cells = F.filter(F.coalesce(_top_cells("dns"), F.array().cast(CELL_TYPE)), lambda c: c["column"] != "domain_name")
    return parsed.withColumn("cells", F.transform(F.concat(F.array(_domain_cell()), cells), finish))


def exploded_cells(df: DataFrame, keep: Sequence[str] = ("line_no", "source")) -> DataFrame:
    return df.select(*keep, F.explode("cells").alias("c")).select(*keep, "c.column", "c.missing", "c.value")


# ------------------------------------------------------------ profile table


def missing_profile(cells_df: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """``column, source, rows, missing, seen`` for every column and every listed source.

    ``seen`` tells whether the column occurs (present or not) in a document of
    that source; a column never seen in a source is missing in all its rows.
    Every document has exactly one ``domain_name`` cell, so the count of those
    cells is the source's row count.
    """
    stats = (
        exploded_cells(cells_df)
        .groupBy("column", "source")
        .agg(F.count(F.lit(1)).alias("cells"), F.count_if(~F.col("missing")).alias("present"))
    )
    by_source = F.map_from_entries(F.collect_list(F.struct("source", F.struct("cells", "present"))))
    every_source = F.explode(F.array(*[F.lit(s) for s in sources])).alias("source")
    grid = (
        stats.groupBy("column").agg(by_source.alias("found"))
        .select("column", "found", every_source)
        .select("column", "source", F.try_element_at("found", F.col("source")).alias("cell"))
    )
    # The windows run over one row per column and source.
    rows = F.max(F.when(F.col("column") == "domain_name", F.col("cell.cells"))).over(Window.partitionBy("source"))
    return grid.withColumn("rows", F.coalesce(rows, F.lit(0))).select(
        "column", "source", "rows",
        (F.col("rows") - F.coalesce("cell.present", F.lit(0))).alias("missing"),
        F.col("cell").isNotNull().alias("seen"),
    )


def with_pct(profile: DataFrame) -> DataFrame:
    return profile.select(
        "column", "source", "rows", "missing",
        F.try_divide(100.0 * F.col("missing"), F.col("rows").cast("double")).alias("missing_pct"),
    )


def table_summary(profile: DataFrame) -> DataFrame:
    """Per source: rows, columns, columns with some missing cells, columns missing in every row."""
    return profile.groupBy("source").agg(
        F.max("rows").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("columns"),
        F.count_if(F.col("missing") > 0).cast("bigint").alias("any_missing"),
        F.count_if(F.col("missing") == F.col("rows")).cast("bigint").alias("all_missing"),
    )


def _task_labels(source: Column, tasks: Sequence[str], benign: str) -> Column:
    """The (task, label) pairs a source's rows belong to: benign rows to every task with label 0."""
    pairs = F.array(*[F.struct(F.lit(t).alias("task"), F.lit(0).alias("label")) for t in tasks])
    own = F.array(F.struct(source.alias("task"), F.lit(1).alias("label")))
    return F.when(source == benign, pairs).when(source.isin(*tasks), own).otherwise(F.array().cast(
        "array<struct<task: string, label: int>>"
    ))


def task_rates(profile: DataFrame, tasks: Sequence[str] = TASKS, benign: str = BENIGN) -> DataFrame:
    """Per (task, column) over the columns seen in the benign or the task's documents.

    ``a, b`` = missing and present counts of the benign class, ``c, d`` of the
    task's class, and their missing rates. One pass: each profile row is
    assigned to the tasks its source belongs to.
    """
    tagged = profile.select("*", F.explode(_task_labels(F.col("source"), tasks, benign)).alias("__t"))
    is_benign = F.col("__t.label") == 0
    agg = tagged.groupBy(F.col("__t.task").alias("task"), "column").agg(
        F.max("seen").alias("__seen"),
        F.sum(F.when(is_benign, F.col("missing"))).alias("a"),
        F.sum(F.when(is_benign, F.col("rows") - F.col("missing"))).alias("b"),
        F.sum(F.when(~is_benign, F.col("missing"))).alias("c"),
        F.sum(F.when(~is_benign, F.col("rows") - F.col("missing"))).alias("d"),
    )
    out = agg.filter("__seen").select("task", "column", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in "abcd"])
    return out.select(
        "*",
        F.try_divide(F.col("a"), (F.col("a") + F.col("b")).cast("double")).alias("rate_benign"),
        F.try_divide(F.col("c"), (F.col("c") + F.col("d")).cast("double")).alias("rate_malicious"),
    )


def missing_effect_size(rates: DataFrame, cutoff: float = 0.2) -> DataFrame:
    h = cohens_h(F.col("rate_malicious"), F.col("rate_benign"))
    return rates.select("task", "column", "rate_benign", "rate_malicious", h.alias("h"), (h < cutoff).alias("small"))


def missing_chi_square(rates: DataFrame, min_rate: float) -> DataFrame:
    """Yates chi-square of missing x class per column, p-value, pooled rate and the sparse-no-signal flag."""
    chi2 = yates_chi_square(F.col("a"), F.col("b"), F.col("c"), F.col("d"))
    n = (F.col("a") + F.col("b") + F.col("c") + F.col("d")).cast("double")
    pooled = F.try_divide((F.col("a") + F.col("c")).cast("double"), n)
    out = rates.select(
        "task", "column",
        *[F.col(c).cast("bigint").alias(c) for c in "abcd"],
        pooled.alias("pooled_rate"), chi2.alias("chi2"),
    )
    return out.select(
        "*",
        chi_square_p(F.col("chi2")).alias("p"),
        ((F.col("pooled_rate") > min_rate) & (F.col("chi2") < CHI2_CRITICAL_1DF_05)).alias("flagged"),
    )


def high_missing(rates: DataFrame, threshold: float = MISSING_THRESHOLD) -> Column:
    return (F.col("rate_benign") > threshold) | (F.col("rate_malicious") > threshold)


def rdap_prune_decisions(rates: DataFrame, threshold: float = MISSING_THRESHOLD, keep=("dnssec",), drop=("name",)) -> DataFrame:
    decision = (
        F.when(F.col("column").isin(*drop), F.lit("drop"))
        .when(F.col("column").isin(*keep), F.lit("keep"))
        .when(high_missing(rates, threshold), F.lit("drop"))
        .otherwise(F.lit("keep"))
    )
    return rates.select("task", "column", "rate_benign", "rate_malicious", decision.alias("decision"))


# Columns the DNS text always keeps, per task.
DNS_ALWAYS_KEEP = {"malware": ("MX",), "phishing": ("MX", "NS", "SOA")}
DNS_ALWAYS_DROP = ("A", "dnssec", "sources")


def dns_prune_decisions(rates: DataFrame, threshold: float = MISSING_THRESHOLD) -> DataFrame:
    keep_for_task = F.lit(False)
    for task, cols in DNS_ALWAYS_KEEP.items():
        keep_for_task = keep_for_task | ((F.col("task") == task) & F.col("column").isin(*cols))
    decision = (
        F.when(F.col("column").isin(*DNS_ALWAYS_DROP), F.lit("drop"))
        .when(keep_for_task, F.lit("keep"))
        .when(high_missing(rates, threshold), F.lit("drop"))
        .otherwise(F.lit("keep"))
    )
    return rates.select("task", "column", "rate_benign", "rate_malicious", decision.alias("decision"))


def column_alignment(rates: DataFrame) -> DataFrame:
    """Per (task, column): present in both classes, or only in one."""
    in_benign, in_mal = F.col("b") > 0, F.col("d") > 0
    side = F.when(in_benign & in_mal, "both").when(in_benign, "benign_only").when(in_mal, "malicious_only")
    return rates.select("task", "column", side.alias("side")).filter(F.col("side").isNotNull())


def kept_columns(decisions: DataFrame) -> dict[str, list[str]]:
    """Per task, the kept column names (one row per column is collected)."""
    out: dict[str, list[str]] = {}
    for r in decisions.filter(F.col("decision") == "keep").select("task", "column").collect():
        out.setdefault(r["task"], []).append(r["column"])
    return out


def featureless_lines(cells_df: DataFrame, kept: dict[str, list[str]], ignore: Sequence[str], benign: str = BENIGN) -> DataFrame:
    """``task, line_no`` of documents whose kept columns (other than ``ignore``) are all missing.

    Evaluated per row on the cell array (the kept lists are small literals),
    so the check needs no shuffle and one pass serves every task.
    """
    tasks = sorted(kept)
    if not tasks:
        return cells_df.sparkSession.createDataFrame([], "task string, line_no bigint")
    informative = F.create_map(*[
        x for t in tasks
        for x in (F.lit(t), F.array(*[F.lit(c) for c in kept[t] if c not in ignore]).cast("array<string>"))
    ])

    def empty_for(t: Column) -> Column:
        cols = informative[t]
        in_task = (F.col("source") == benign) | (F.col("source") == t)
        return in_task & ~F.exists("cells", lambda c: ~c["missing"] & F.array_contains(cols, c["column"]))

    hits = F.filter(F.array(*[F.lit(t) for t in tasks]), empty_for)
    return cells_df.select(F.explode(hits).alias("task"), "line_no")


def top_values(
    cells_df: DataFrame, rates: DataFrame, profile: DataFrame, k: int = 5, threshold: float = MISSING_THRESHOLD,
    tasks: Sequence[str] = TASKS, benign: str = BENIGN,
) -> DataFrame:
    """Top ``k`` cell values (missing as one null value) of each mostly-missing column, per task and class.

    The sparse (task, column) list is per-column statistics and is collected;
    value counts are a map-side combined aggregate, and the top-k window
    gets a partial group limit before its exchange.
    """
    pairs = [(r["task"], r["column"]) for r in rates.filter(high_missing(rates, threshold)).select("task", "column").collect()]
    schema = "task string, column string, label tinyint, value string, count bigint"
    if not pairs:
        return cells_df.sparkSession.createDataFrame([], schema)
    columns = sorted({c for _, c in pairs})
    cells = exploded_cells(cells_df).filter(F.col("column").isin(columns) & ~F.col("missing"))
    value_counts = cells.groupBy("source", "column", "value").agg(F.count(F.lit(1)).alias("count"))
    missing_counts = profile.filter(F.col("column").isin(columns) & (F.col("missing") > 0)).select(
        "source", "column", F.lit(None).cast("string").alias("value"), F.col("missing").alias("count")
    )
    both = value_counts.unionByName(missing_counts)
    tagged = both.select(F.explode(_task_labels(F.col("source"), tasks, benign)).alias("__t"), "column", "value", "count")
    labelled = tagged.select(
        F.col("__t.task").alias("task"), "column", F.col("__t.label").cast("tinyint").alias("label"), "value", "count"
    )
    # One row per sparse (task, column).
    wanted = cells_df.sparkSession.createDataFrame(pairs, "task string, column string")
    labelled = labelled.join(F.broadcast(wanted), ["task", "column"], "left_semi")
    order = Window.partitionBy("task", "column", "label").orderBy(F.col("count").desc(), F.col("value").asc_nulls_first())
    ranked = labelled.withColumn("__r", F.row_number().over(order)).filter(F.col("__r") <= k)
    return ranked.select("task", "column", "label", "value", F.col("count").cast("bigint").alias("count"))


def singleton_columns(cells_df: DataFrame, prefix: str = "entities.") -> DataFrame:
    """Columns under ``prefix`` with exactly one non-missing cell, with that line and value."""
    cells = exploded_cells(cells_df).filter(F.col("column").startswith(prefix) & ~F.col("missing"))
    agg = cells.groupBy("column").agg(F.count(F.lit(1)).alias("__n"), F.min(F.struct("line_no", "value")).alias("__v"))
    return agg.filter(F.col("__n") == 1).select("column", F.col("__v.line_no").alias("line_no"), F.col("__v.value").alias("value"))


def flat_cells(cells_df: DataFrame) -> DataFrame:
    """Long-form present cells: ``line_no, column, value``."""
    return exploded_cells(cells_df).filter(~F.col("missing")).select("line_no", "column", "value")


# ---------------------------------------------------------- nested structure


def _variant_items(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _variant_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def rdap_list_fields(parsed: DataFrame) -> DataFrame:
    """``column, item`` for every item of the RDAP list fields (name servers, status, entity lists)."""
    root = F.col("types.rdap")
    lists = F.array(
        F.struct(F.lit("nameservers").alias("column"), root["nameservers"].alias("v")),
        F.struct(F.lit("status").alias("column"), root["status"].alias("v")),
    )
    roles = F.transform(
        F.map_entries(F.coalesce(_variant_object(root["entities"]), F.create_map().cast("map<string,variant>"))),
        lambda e: F.struct(F.concat(F.lit("entities."), e["key"]).alias("column"), e["value"].alias("v")),
    )
    fields = parsed.select(F.explode(F.concat(lists, roles)).alias("f"))
    items = fields.select(F.col("f.column").alias("column"), F.explode(_variant_items(F.col("f.v"))).alias("item"))
    return items


def element_counts(parsed: DataFrame) -> DataFrame:
    """Distinct list elements per column and their counts; objects compare regardless of key order.

    A string item is kept unchanged; any other item becomes compact JSON with
    keys sorted at every depth (the variant encoding sorts them). Null items
    are dropped.
    """
    items = rdap_list_fields(parsed).filter(~F.is_variant_null(F.col("item")))
    element = F.when(variant_type(F.col("item")) == "STRING", F.try_variant_get(F.col("item"), "$", "string")).otherwise(
        F.to_json(F.col("item"))
    )
    return items.groupBy("column", element.alias("element")).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def entity_keys(parsed: DataFrame) -> DataFrame:
    """Distinct ``(role, key)`` over all entity objects; keys are case-sensitive."""
    roles = F.map_entries(F.coalesce(_variant_object(F.col("types.rdap")["entities"]), F.create_map().cast("map<string,variant>")))
    per_role = parsed.select(F.explode(roles).alias("r")).select(
        F.col("r.key").alias("role"), F.explode(_variant_items(F.col("r.value"))).alias("entity")
    )
    keys = per_role.select("role", F.explode(F.map_keys(_variant_object(F.col("entity")))).alias("key"))
    return keys.distinct()


DNS_OBJECT_MEMBERS = ("SOA", "zone_SOA", "remarks", "dnssec", "sources")


def nested_keys(parsed: DataFrame, members: Sequence[str] = DNS_OBJECT_MEMBERS, root: str = "dns") -> DataFrame:
    """Distinct ``(member, key)``: own keys of each object-valued member."""
    types = F.col(f"types.{root}")
    arr = F.array(*[F.struct(F.lit(m).alias("member"), types[m].alias("v")) for m in members])
    per_member = parsed.select(F.explode(arr).alias("m")).filter(variant_type(F.col("m.v")) == "OBJECT")
    keys = per_member.select(F.col("m.member").alias("member"), F.explode(F.map_keys(_variant_object(F.col("m.v")))).alias("key"))
    return keys.distinct()
