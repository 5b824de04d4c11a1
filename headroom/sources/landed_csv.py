"""Parse CSV files with arbitrary schemas that are stored as DataFrame rows.

Spark's CSV reader supports neither per-file headers nor record numbers, so files are split into
records and fields with regular expressions inside the JVM.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, get

from headroom.errors import MissingInputError
from headroom.operators.keyed import aggregate, columns_except
from headroom.sources.columns import collect_column_types, make_names_unique
from headroom.sources.landing import FOLDER_KEY
from headroom.workspace import stage

FILE_KEY = [*FOLDER_KEY, "download_id", "member_no", "landed_name"]
TOO_MANY_FIELDS = "size(fields) > size(header)"

# A quote is special only at the start of a field. Inside a quoted field, it is escaped by doubling.
_QUOTED_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_csv_lines(files: DataFrame) -> DataFrame:
    """Return each ``.csv`` file with its parsed ``header`` and raw ``lines``, header line included.

    Byte order marks and empty lines are skipped. Files are repartitioned because the landing store
    colocates files from the same source.
    """
    text_expr = (
        r"regexp_replace(make_valid_utf8(CAST(content AS string)), r'\A\x{FEFF}', '')"
    )
    lines_expr = f"explode(array(regexp_extract_all({text_expr}, r'{_RECORD_PATTERN}', 0))) AS lines"
    return (
        files.filter(col("landed_name").endswith(".csv"))
        .repartition("download_id", "member_no")
        .selectExpr(*FILE_KEY, lines_expr)
        .selectExpr("*", f"coalesce({_fields('get(lines, 0)')}, array()) AS header")
    )


def parse_csv_records(csv_files: DataFrame) -> DataFrame:
    """Explode ``lines`` into one row per record, with ``fields`` and ``record_no`` (0 for the header)."""
    passthrough_cols = columns_except(csv_files, "lines")
    return csv_files.selectExpr(
        *passthrough_cols, "posexplode_outer(lines) AS (k, line)"
    ).selectExpr(
        *passthrough_cols, "coalesce(k, 0) AS record_no", f"{_fields('line')} AS fields"
    )


def _fields(line_expr: str) -> str:
    quoted, trailing = (
        f"""regexp_extract(f, r'(?s)"({_QUOTED_PATTERN})"?(.*)', {i})""" for i in (1, 2)
    )
    return f"""transform(regexp_extract_all(',' || {line_expr}, r',({_FIELD_PATTERN})', 1),
        f -> IF(startswith(f, '"'), replace({quoted}, '""', '"') || {trailing}, f))"""


def conform_to_header(records: DataFrame) -> DataFrame:
    """Drop records with more fields than their header, and set empty or missing fields to null."""
    padded = expr(
        "transform(header, (name, k) -> IF(get(fields, k) = '', NULL, get(fields, k)))"
    )
    return records.filter(f"NOT ({TOO_MANY_FIELDS})").withColumn("fields", padded)


def profile_columns(records: DataFrame) -> DataFrame:
    """Infer the type and compute summary statistics for each column of each file.

    Expects the output of ``conform_to_header``. All-null columns are inferred as double.
    """
    column_key = [*FILE_KEY, "column_no", "column_name"]
    cells = records.selectExpr(
        "*", "posexplode(header) AS (k, column_name)"
    ).selectExpr(
        "*", "k + 1 AS column_no", "IF(record_no > 0, fields[k], NULL) AS text"
    )
    value_counts = aggregate(
        cells, [*column_key, "text"], "count_if(record_no > 0) AS times"
    ).selectExpr(
        "*",
        r"IF(text RLIKE r'\A-?[0-9]+\z', try_cast(text AS bigint), NULL) AS whole",
        r"""IF(text RLIKE r'\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z',
            try_cast(text AS double), NULL) AS number""",
    )
    is_string = "count(number) < count(text)"
    is_integer = "count(whole) = greatest(count(text), 1)"
    return aggregate(
        value_counts,
        column_key,
        f"IF({is_string}, 'string', IF({is_integer}, 'bigint', 'double')) AS inferred_type",
        "sum(times) AS records",
        "sum(nvl2(text, 0, times)) AS null_values",
        f"""IF({is_string}, count(text),
            IF({is_integer}, count(DISTINCT whole), count(DISTINCT number))) AS distinct_values""",
        f"IF({is_string}, NULL, min(number)) AS min_value",
        f"IF({is_string}, NULL, max(number)) AS max_value",
        f"IF({is_string}, NULL, sum(number * times)) AS total",
    )


def read_landed_csv(
    files: DataFrame,
    source: str,
    area_id: int | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """Read a source's CSV files with an inferred schema, matching columns by header name.

    Optionally filter by ``area_id`` and ``file_name``. Raises ``MissingInputError`` if no file matches.
    """
    filters = {"area_id": area_id, "source_name": source, "landed_name": file_name}
    for column, value in filters.items():
        files = files if value is None else files.filter(col(column) == value)
    records = stage(parse_csv_records(split_csv_lines(files)))
    if records.isEmpty():
        path = "/".join(
            "*" if value is None else str(value) for value in filters.values()
        )
        raise MissingInputError(f"No CSV file has been landed as {path}")
    # Disambiguate duplicate header names by appending their column position.
    header_expr = """transform(header, (name, k) -> IF(array_position(header, name) = k + 1,
        name, concat(name, '~', k + 1)))"""
    records = conform_to_header(records).withColumn("header", expr(header_expr))
    # The type names sort from narrowest to widest, so max() selects the widest type.
    widest_type = (
        "coalesce(max(IF(distinct_values > 0, inferred_type, NULL)), 'double') AS type"
    )
    profiles = profile_columns(records).withColumnRenamed("column_name", "name")
    types = collect_column_types(
        aggregate(profiles, ["name"], widest_type, "avg(column_no) AS place"), "place"
    )
    positions = {name: array_position("header", name).cast("int") - 1 for name in types}
    typed_cols = (
        get("fields", positions[name]).cast(data_type)
        for name, data_type in types.items()
    )
    return (
        records.filter("record_no > 0")
        .select(*typed_cols)
        .toDF(*make_names_unique(types))
    )
