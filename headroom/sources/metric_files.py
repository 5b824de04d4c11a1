"""Read and validate the scorecard's required columns from the publishers' metric CSVs."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from headroom import rules
from headroom.functions.numbers import decimal_number, whole_number
from headroom.sources.landed_csv import FILE_KEY, parse_csv_records, split_csv_lines
from headroom.sources.landing import FOLDER_KEY
from headroom.workspace import stage

# Required CSV headers for each source, mapped to their output column names.
REQUIRED_HEADERS = {
    "housing_units": {
        "commntydst": "commntydst",
        **{f"comp{year}": f"comp{year}" for year in rules.SCORED_YEARS},
    },
    "school_capacity": {
        "Geo Dist": "geo_dist",
        "Org Enroll": "org_enroll",
        "Org Target Cap": "org_target_cap",
    },
    "transit_access": {
        "Census ID": "census_id",
        "Threshold": "threshold",
        "Weighted_average_total_jobs": "weighted_average_total_jobs",
    },
}
FRACTIONAL_COLUMNS = {"weighted_average_total_jobs"}


class MetricScan(NamedTuple):
    """Validation results for the metric CSVs.

    ``files`` has one row per file, with missing required headers in ``lacks``. ``records`` has one
    row per record of the files with all required headers, with any validation error in ``problem``.
    """

    files: DataFrame
    records: DataFrame

    def table(self, source: str) -> DataFrame:
        """Return the valid records of ``source`` with typed columns."""
        columns = REQUIRED_HEADERS[source].values()
        typed_cols = (
            f"{_parse_number_expr(name, f'needed[{i}]')} AS {name}"
            for i, name in enumerate(columns)
        )
        valid_df = self.records.filter(f"source_name = '{source}' AND problem IS NULL")
        return valid_df.selectExpr(*FOLDER_KEY, "download_id", "record_no", *typed_cols)

    def rejected(self) -> DataFrame:
        """Return the rejected records with their raw fields, source file and validation error."""
        invalid_df = self.records.filter("problem IS NOT NULL")
        return invalid_df.select(*FILE_KEY, "record_no", "problem", "fields")

    def unusable(self) -> DataFrame:
        """Return the files that are missing a required header."""
        return self.files.filter("size(lacks) > 0")


def scan_metric_files(files: DataFrame) -> MetricScan:
    """Parse and validate the landed ``.csv`` files of the metric sources."""
    header_cases = " ".join(
        f"WHEN '{source}' THEN array{tuple(headers)}"
        for source, headers in REQUIRED_HEADERS.items()
    )
    csv_files = split_csv_lines(
        files.filter(col("source_name").isin(*REQUIRED_HEADERS))
    ).selectExpr(
        *FILE_KEY,
        "lines",
        "size(header) AS width",
        f"array_except(CASE source_name {header_cases} END, header) AS lacks",
        f"""transform(CASE source_name {header_cases} END,
            name -> int(array_position(header, name)) - 1) AS positions""",
    )
    parsed_df = parse_csv_records(csv_files).filter("record_no = 0 OR size(lacks) = 0")
    validated_df = (
        parsed_df.selectExpr("*", "transform(positions, k -> get(fields, k)) AS needed")
        .selectExpr("*", f"{_validation_error_expr()} AS problem")
        .selectExpr(
            *FILE_KEY,
            "record_no",
            "lacks",
            "needed",
            "problem",
            "nvl2(problem, fields, NULL) AS fields",
        )
    )
    staged_df = stage(validated_df, partition_by="source_name")
    return MetricScan(
        staged_df.filter("record_no = 0").select(*FILE_KEY, "lacks"),
        staged_df.filter("record_no > 0").drop("lacks"),
    )


def _parse_number_expr(column: str, text_expr: str) -> str:
    return (
        decimal_number(text_expr)
        if column in FRACTIONAL_COLUMNS
        else whole_number(text_expr)
    )


def _validation_error_expr() -> str:
    invalid_number_cases = " ".join(
        f"""WHEN source_name = '{source}' AND get(needed, {i}) != ''
            AND {_parse_number_expr(column, f'get(needed, {i})')} IS NULL THEN 'bad number in {header}'"""
        for source, headers in REQUIRED_HEADERS.items()
        for i, (header, column) in enumerate(headers.items())
    )
    field_count_error = "concat(size(fields), ' fields where the header has ', width)"
    return f"CASE WHEN size(fields) != width THEN {field_count_error} {invalid_number_cases} END"
