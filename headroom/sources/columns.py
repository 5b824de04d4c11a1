"""Helpers for dynamic schemas, where column names come from the data."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

from headroom.errors import DataQualityError

# The schema must fit in driver memory, and query planning is very slow for wider ones.
MAX_COLUMNS = 10_000


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def collect_column_types(
    columns_df: DataFrame, order_by: str = "name"
) -> dict[str, str]:
    """Collect a ``name`` to ``type`` mapping, raising if it exceeds ``MAX_COLUMNS``."""
    rows = (
        columns_df.orderBy(order_by, "name")
        .select("name", "type")
        .take(MAX_COLUMNS + 1)
    )
    if len(rows) > MAX_COLUMNS:
        raise DataQualityError(
            f"The input has more than {MAX_COLUMNS} different column names"
        )
    return dict(rows)


def make_names_unique(names: Iterable[str]) -> list[str]:
    """Return the names with ``~2``, ``~3``, etc. appended to case-insensitive duplicates."""
    counts, result = Counter(), []
    for name in names:
        counts[name.lower()] += 1
        result.append(
            name if counts[name.lower()] == 1 else f"{name}~{counts[name.lower()]}"
        )
    return result
