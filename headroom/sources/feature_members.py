"""Flattening GeoJSON features whose members are not known in advance."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, map_from_arrays, try_element_at

from headroom.operators.keyed import aggregate
from headroom.sources.boundary_documents import FEATURE_KEY
from headroom.sources.columns import collect_column_types, make_names_unique
from headroom.sources.decoding import decode_rows
from headroom.workspace import stage

_MEMBERS_SCHEMA = """members array<struct<column_name: string, value_type: string, text_value: string,
    number_value: double, array_items: bigint, json: string>>"""
# Where a column of one kind of value is read from, and its type.
_VALUE_TYPE_MAPPING = {
    "string": ("text_value", "string"),
    "number": ("number_value", "double"),
    "boolean": ("text_value", "boolean"),
}


def flatten_members(features: DataFrame) -> DataFrame:
    """Replace the text of each ``feature`` by its ``members``, named by their paths with dots.

    Arrays stay whole, empty objects give nothing, and of equal names the last counts.
    """
    texts = features.select(*FEATURE_KEY, "feature")
    return stage(decode_rows(texts, ["feature"], _parse_members, _MEMBERS_SCHEMA))


def pivot_members(features: DataFrame) -> DataFrame:
    """One column for each name among the ``members`` of any feature.

    A column of only strings, numbers or booleans has that type. One of arrays, whose depth may
    differ from row to row, or of mixed values holds JSON text.
    """
    members = features.selectExpr("inline(members)").selectExpr(
        "column_name AS name", "nullif(value_type, 'null') AS type"
    )
    kinds = aggregate(
        members, ["name"], "IF(min(type) = max(type), min(type), 'mixed') AS type"
    )
    types, columns = collect_column_types(kinds), []
    for name, kind in types.items():
        field, data_type = _VALUE_TYPE_MAPPING.get(kind, ("json", "string"))
        columns.append(try_element_at("by_name", lit(name))[field].cast(data_type))
    named = features.withColumn(
        "by_name", map_from_arrays("members.column_name", "members")
    )
    return named.select(*FEATURE_KEY, *columns).toDF(
        *make_names_unique([*FEATURE_KEY, *types])
    )


def _parse_members(text: str | None) -> Iterator[tuple]:
    try:
        feature = json.loads(text or "")
    except json.JSONDecodeError:
        # A feature that was a bare string comes without its quotes.
        feature = None
    leaves = dict(_leaves(feature, "")) if isinstance(feature, dict) else {}
    yield (
        [
            (name, *_describe_value(value), json.dumps(value))
            for name, value in leaves.items()
        ],
    )


def _leaves(members: dict, prefix: str) -> Iterator[tuple[str, object]]:
    for name, value in members.items():
        if isinstance(value, dict):
            yield from _leaves(value, f"{prefix}{name}.")
        else:
            yield prefix + name, value


def _describe_value(value: object) -> tuple:
    """The kind of a value, and its text, number or count of items."""
    if isinstance(value, list):
        return "array", None, None, _count_items(value)
    if isinstance(value, bool):
        return "boolean", json.dumps(value), None, None
    if isinstance(value, str):
        return "string", value.encode(errors="replace").decode(), None, None
    return (
        ("null", None, None, None)
        if value is None
        else ("number", None, float(value), None)
    )


def _count_items(array: list) -> int:
    return sum(_count_items(item) if isinstance(item, list) else 1 for item in array)
