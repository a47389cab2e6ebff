"""Reading whole RDAP documents in Arrow batches: rendered text fields and flattened cells.

Entities nest lists of objects whose values may have any type, and objects nest to any depth. Each document
is parsed once here, in tasks that Spark schedules like any other projection: no shuffle is added.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from domainsift.functions.slices import map_slices
from domainsift.functions.text import NA

# Entity roles rendered into RDAP text, each with the fixed key list of its entities.
RDAP_ENTITY_KEYS = {
    "abuse": ["name", "type", "email", "url", "tel", "handle"],
    "registrar": ["name", "email", "whois_server", "url", "tel", "handle", "type"],
    "registrant": ["name", "email", "whois_server", "url", "rir", "tel", "handle", "type"],
    "admin": ["name", "email", "handle", "type"],
}
RDAP_LIST_FIELDS = ["nameservers", "status"]
DIALECTS = ("malware", "phishing")

FIELDS_TYPE = "struct<" + ", ".join(f"{name}: string" for name in [*RDAP_ENTITY_KEYS, *RDAP_LIST_FIELDS]) + ">"
CELLS_TYPE = "array<struct<column: string, missing: boolean, value: string>>"
_ID_PATH = re.compile(r"(^|\.)_id")


class _Decimal(float):
    """A JSON number with a fraction or exponent that remembers its spelling."""

    def __new__(cls, spelling: str):
        number = super().__new__(cls, spelling)
        number.spelling = spelling
        return number


def _load(doc: str | None) -> dict:
    return json.loads(doc, parse_float=_Decimal, strict=False) if doc else {}


def _json_text(value) -> str:
    """Compact JSON with keys in document order."""
    if isinstance(value, _Decimal):
        return value.spelling
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _utf8(text: str) -> str:
    """Half a surrogate pair, which JSON can escape but UTF-8 can't hold, becomes ``?``."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def _plain(value) -> str:
    return value if isinstance(value, str) else _json_text(value)


def _entity_value(value, dialect: str) -> str:
    """Malware text trims values and leaves out every empty, zero or false one; phishing text only null, '' and []."""
    if dialect == "malware":
        return ("True" if value is True else _plain(value).strip() or NA) if value else NA
    if value is None or value in ("", []):
        return NA
    return str(value) if isinstance(value, bool) else _plain(value)


def _role_text(entities, role: str, dialect: str) -> str:
    found = entities.get(role) if isinstance(entities, dict) else None
    listed = [e for e in found if isinstance(e, dict)] if isinstance(found, list) else []
    keys = RDAP_ENTITY_KEYS[role]
    return " ; ".join(" | ".join(f"{k}: {_entity_value(e.get(k), dialect)}" for k in keys) for e in listed) or NA


def _list_text(items) -> str:
    kept = [_plain(i).strip() for i in items if i is not None and i != ""] if isinstance(items, list) else []
    return ", ".join(kept) if kept else NA


def rendered_fields(doc: Column, dialect: str) -> Column:
    """Struct of ``"<name>: <text>"`` per entity role and list field of a well-formed document.

    An entity shows the fixed keys of its role (case-sensitive). A missing, non-list or empty role is ``NA``;
    list items that are not objects are passed over.
    """
    if dialect not in DIALECTS:
        raise ValueError(f"unknown dialect {dialect!r}")

    def fields(text: str | None) -> dict[str, str]:
        record = _load(text).get("rdap")
        record = record if isinstance(record, dict) else {}
        out = {role: _role_text(record.get("entities"), role, dialect) for role in RDAP_ENTITY_KEYS}
        out |= {name: _list_text(record.get(name)) for name in RDAP_LIST_FIELDS}
        return {name: _utf8(f"{name}: {value}") for name, value in out.items()}

    schema = pa.struct([(name, pa.string()) for name in [*RDAP_ENTITY_KEYS, *RDAP_LIST_FIELDS]])

    @F.arrow_udf(FIELDS_TYPE)
    def render(docs: pa.Array) -> pa.Array:
        return map_slices(fields, docs, schema)

    return render(doc)


def _leaves(record: dict) -> Iterator[tuple[str, object]]:
    """Dotted paths and values of all members that are not objects, in document order."""
    waiting = list(reversed(record.items()))
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            waiting.extend((f"{path}.{key}", inner) for key, inner in reversed(value.items()))
        else:
            yield path, value


def flattened_cells(doc: Column) -> Column:
    """``array<struct<column, missing, value>>``: ``domain_name`` and every leaf path under ``rdap``.

    Objects are descended to any depth, lists are leaves. A cell is missing when null, a blank string or an
    empty list; ``value`` is its compact JSON. Paths with a part that starts with ``_id`` are left out. Members that
    share a path, such as ``domain_name`` under ``rdap``, are one cell: the first that isn't missing.
    """

    def cell(path: str, value) -> dict:
        missing = value is None or value == [] or (isinstance(value, str) and not value.strip())
        return {"column": _utf8(path), "missing": missing, "value": None if value is None else _utf8(_json_text(value))}

    def cells(text: str | None) -> list[dict]:
        document = _load(text)
        record = document.get("rdap")
        found = _leaves(record) if isinstance(record, dict) else ()
        by_path = {"domain_name": cell("domain_name", document.get("domain_name"))}
        for path, value in found:
            if not _ID_PATH.search(path) and by_path.get(path, {"missing": True})["missing"]:
                by_path[path] = cell(path, value)
        return list(by_path.values())

    schema = pa.list_(pa.struct([("column", pa.string()), ("missing", pa.bool_()), ("value", pa.string())]))

    @F.arrow_udf(CELLS_TYPE)
    def flatten(docs: pa.Array) -> pa.Array:
        return map_slices(cells, docs, schema)

    return flatten(doc)
