"""Read and write CSV exports: UTF-8 with a header and doubled quotes, for lossless round trips."""

from pyspark.sql import DataFrame, SparkSession

from headroom.errors import MissingInputError
from headroom.functions.numbers import as_type
from headroom.sources.files import Location

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so keep each file small.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Create or overwrite a CSV directory. Nulls and empty strings both become empty fields."""
    options = {"lineSep": "\n", "emptyValue": "", "maxRecordsPerFile": ROWS_PER_FILE}
    df.write.options(**_CSV_OPTIONS, **options).csv(path, mode="overwrite")


def read_exported_csv(
    spark: SparkSession, path: str, schema: str, description: str = "CSV input"
) -> DataFrame:
    """Read ``write_csv`` output, failing on malformed values or a header not matching ``schema``.

    Setting ``lineSep`` explicitly stops the parser from normalizing line breaks in quoted fields.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, lineSep="\n", mode="FAILFAST"
    )
    return reader.csv(
        Location(spark, path).require(description), multiLine=True, enforceSchema=False
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: dict[str, str] | None = None,
    description: str = "CSV input",
) -> DataFrame:
    """Read ``columns``, a mapping of header name to type, regardless of their order in the file.

    If ``columns`` is omitted, read all columns and infer the schema, which takes an extra pass.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    df = reader.csv(Location(spark, path).require(description), inferSchema=not columns)
    if not columns:
        return df
    if missing_columns := [name for name in columns if name not in df.columns]:
        raise MissingInputError(
            f"The {description} at {path} lacks the columns {missing_columns}"
        )
    cast_exprs = (
        f"{as_type(f'`{name}`', data_type)} AS `{name}`"
        for name, data_type in columns.items()
    )
    return df.selectExpr(*cast_exprs)
