"""The main text of web pages, found by comparing each page with its neighbour on the same host.

What a site repeats from page to page is its frame, not its articles. Pages are sorted by URL path within each host, and a page is
compared with the neighbour whose path is most like its own: their lines are aligned by a longest common subsequence,
and shared lines go. Where markup settles what a line is (an article, a menu, an advert), it has the last word:
sites also repeat articles, and change their adverts.

Sorted pages are cut into chunks. The last page before a chunk and the first one after it are sent along, so results don't depend on where the cuts fall.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import compress
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domainsift.llm.page_lines import ARTICLE, CLUTTER, OPEN, page_lines
from domainsift.llm.tables import map_batches

# A neighbour that shares more than this part of a page's open text is a copy of it and tells nothing.
MOST_SHARED = 0.9

# Bytes of alignment rows held at once; longer pages are aligned in halves.
ALIGNMENT_BYTES = 1 << 24


def _rows(a: Sequence, b: Sequence) -> Iterator[int]:
    """After each item of ``a``, bits of ``b``: a zero wherever the common subsequence gets longer."""
    places: dict = {}
    for j, item in enumerate(b):
        places[item] = places.get(item, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    yield row
    for item in a:
        match = row & places.get(item, 0)
        row = (row + match | row - match) & full
        yield row


def _lengths(a: Sequence, b: Sequence) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and the first 0, 1, ... items of ``b``."""
    *_, row = _rows(a, b)
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.append(0, np.cumsum(1 - bits.astype(np.int64)))


def aligned(a: Sequence, b: Sequence) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    whole = [*range(start), *range(len(a) - end, len(a))]
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    shared = set(a) & set(b)
    at = [i for i, x in enumerate(a) if x in shared]
    a, b = [a[i] for i in at], [x for x in b if x in shared]
    if not a:
        return whole
    if len(a) > 1 and len(a) * len(b) > 8 * ALIGNMENT_BYTES:
        half = len(a) // 2
        split = int((_lengths(a[:half], b) + _lengths(a[half:][::-1], b[::-1])[::-1]).argmax())
        found = aligned(a[:half], b[:split]) + [half + i for i in aligned(a[half:], b[split:])]
    else:
        rows, found, j = list(_rows(a, b)), [], len(b)
        for i in range(len(a), 0, -1):
            # Walk back over items of ``b`` that add nothing, then see whether this item of ``a`` made the step.
            while j and rows[i] >> (j - 1) & 1:
                j -= 1
            if j and rows[i - 1] >> (j - 1) & 1 and a[i - 1] == b[j - 1]:
                found.append(i - 1)
                j -= 1
    return sorted(whole + [start + at[i] for i in found])


def main_lines(lines: Sequence[str], kinds: Sequence[int], neighbours: Sequence[Sequence[str]]) -> list[str]:
    """What is left of a page's lines after a comparison with the first neighbour that isn't a copy."""
    keep = [k != CLUTTER for k in kinds]
    size = sum(len(x) for x, k in zip(lines, kinds, strict=True) if k == OPEN)
    for other in neighbours if size else ():
        shared = [i for i in aligned(lines, other) if kinds[i] == OPEN]
        if sum(len(lines[i]) for i in shared) <= MOST_SHARED * size:
            for i in shared:
                keep[i] = False
            break
    return list(compress(lines, keep))


def _site_key(url: Column, page: Column) -> Column:
    """Host, path, then all else that orders pages, one a line. Scheme, port, query and fragment don't matter to the path."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^?#]*)"
    url = F.translate(F.coalesce(url, F.lit("")), "\n", " ")
    host, path = F.lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)
    return F.concat_ws("\n", host, path, url, F.coalesce(page.cast("string"), F.lit("")))


def _chunks(keys: DataFrame) -> list[tuple[str, str]]:
    """First and last key of about equal shares of the pages, one for each shuffle partition."""
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = keys.repartitionByRange(parts, "key").select("key", F.spark_partition_id().alias("part"))
    return sorted((r["first"], r["last"]) for r in dealt.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).collect())


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): each page's main text, one line per block.

    A null or empty page has an empty text. A page without a host, or alone on its host, is judged by its markup only. Pages with one path are ordered by URL and id;
    repeated rows stay and count as neighbours. An empty table gives no rows.
    """
    chunks = _chunks(pages.select(_site_key(F.col("url"), F.col("page_id")).alias("key")))
    firsts = [first for first, _ in chunks]
    # The page before a chunk also goes to that chunk, and the page after it.
    guests: dict[str, list[int]] = {}
    for i, (first, last) in enumerate(chunks):
        guests.setdefault(first, []).extend([i - 1] if i else [])
        guests.setdefault(last, []).extend([i + 1] if i + 1 < len(chunks) else [])
    page = pages.schema["page_id"]

    def read(batch: pa.RecordBatch) -> dict:
        lines, kinds = zip(*(page_lines(h or "") for h in batch.column("html").to_pylist()), strict=True) if len(batch) else ((), ())
        row, chunk, guest = [], [], []
        for i, key in enumerate(batch.column("key").to_pylist()):
            for place in (bisect_right(firsts, key) - 1, *guests.get(key, ())):
                guest.append(len(row) > 0 and row[-1] == i)
                row.append(i)
                chunk.append(place)
        take = pa.array(row, pa.int64())
        return {c: batch.column(c).take(take) for c in ("key", "page_id", "url")} | {
            "chunk": pa.array(chunk, pa.int32()), "guest": pa.array(guest, pa.bool_()),
            "lines": pa.array(lines, pa.list_(pa.string())).take(take),
            "kinds": pa.array([bytes(k) for k in kinds], pa.binary()).take(take),
        }

    schema = T.StructType([page]).add("url", "string").add("key", "string").add("chunk", "integer").add("guest", "boolean")
    schema = schema.add("lines", T.ArrayType(T.StringType())).add("kinds", "binary")
    source = pages.select("page_id", "url", "html", _site_key(F.col("url"), F.col("page_id")).alias("key"))
    dealt = map_batches(source, read, schema).repartitionById(max(1, len(chunks)), "chunk").sortWithinPartitions("key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        before = current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                row["site"], row["path"] = row["key"].split("\n", 2)[:2]
                if current:
                    done.append((current, _text(before, current, row)))
                before, current = current, row
            yield _texts(done)
        yield _texts([(current, _text(before, current, None))] if current else [])

    def _texts(done: list[tuple[dict, str]]) -> dict:
        done = [(row, text) for row, text in done if not row["guest"]]
        return {
            "page_id": pa.array([r["page_id"] for r, _ in done]), "url": pa.array([r["url"] for r, _ in done], pa.string()),
            "text": pa.array([t for _, t in done], pa.string()), "n_chars": pa.array([len(t) for _, t in done], pa.int64()),
        }

    return map_batches(dealt, compare, T.StructType([page]).add("url", "string").add("text", "string").add("n_chars", "long"), streams=True)


def _text(before: dict | None, page: dict, after: dict | None) -> str:
    """The main text of ``page``, compared with the neighbour of the more similar path, the one before it on ties."""
    if page["guest"]:
        return ""
    near = [p for p in (before, after) if p and page["site"] and p["site"] == page["site"]]
    near.sort(key=lambda p: -len(commonprefix([p["path"], page["path"]])))
    return "\n".join(main_lines(page["lines"], page["kinds"], [p["lines"] for p in near]))
