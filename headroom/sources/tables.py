"""Schemas and readers for the eleven input tables."""

from pyspark.sql import DataFrame, SparkSession

from headroom import rules
from headroom.errors import MissingInputError
from headroom.functions.geometry import GEOM_TYPE
from headroom.session import apply_default_settings
from headroom.sources.files import Location

# The code column of each district layer.
DISTRICT_CODE_COLUMNS = {
    "community_districts": "boro_cd",
    "school_districts": "school_dist",
    "council_districts": "coun_dist",
}

_SHAPE_SCHEMA = f"shape_leng double, shape_area double, geom {GEOM_TYPE}"
_HOUSING_COLUMNS = [
    "commntydst",
    "comp2020ap",
    *(f"comp{year}" for year in rules.RECORDED_YEARS),
    "cenunits20",
    "filed",
    "approved",
    "permitted",
    "withdrawn",
    "inactive",
]

SCHEMAS = {
    **{
        layer: f"fid bigint, {code} bigint, {_SHAPE_SCHEMA}"
        for layer, code in DISTRICT_CODE_COLUMNS.items()
    },
    "census_blocks": f"""geoid string, boro_code string, boro_name string, ct2020 string,
        cb2020 string, bctcb2020 string, {_SHAPE_SCHEMA}""",
    "housing_units": ", ".join(f"{name} bigint" for name in _HOUSING_COLUMNS),
    "enrollment_reports": """report_id bigint, geo_dist bigint, bldg_id bigint, bldg_enroll bigint,
        target_bldg_cap bigint, org_id bigint, org_name string, org_enroll bigint,
        org_target_cap bigint, data_as_of timestamp_ntz, received_at timestamp_ntz,
        remarks string""",
    "transit_access": "census_id bigint, threshold bigint, weighted_average_total_jobs double",
    "boundary_updates": """update_id bigint, effective_at timestamp_ntz, received_at timestamp_ntz,
        geojson string""",
    "source_downloads": """download_id bigint, area_id bigint, source_name string,
        fetched_at timestamp_ntz, http_status int, file_name string, payload binary""",
    "school_sites": "bldg_id bigint, block_id bigint, x double, y double, seats bigint",
    "block_pupils": "block_id bigint, age_band string, pupils bigint",
}


def get_table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of ``<name>.parquet`` in ``data_dir``, which may be a file or directory."""
    location = Location(spark, f"{data_dir}/{name}.parquet")
    if not location.exists():
        raise MissingInputError(f"The input table {name} is not at {location.path}")
    return location


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = get_table_location(spark, data_dir, name).path
    return apply_default_settings(spark).read.schema(SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    location = get_table_location(spark, data_dir, name)
    reader = apply_default_settings(spark).readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so a single file is passed as a glob.
    glob_pattern = f"{data_dir}/{{{name}}}.parquet"
    return reader.parquet(location.path if location.is_folder() else glob_pattern)
