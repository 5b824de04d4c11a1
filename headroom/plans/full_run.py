"""End-to-end pipeline from raw downloads to the published scorecard, with resumable stages."""

import logging
import time
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from headroom.errors import DataQualityError, MissingInputError
from headroom.functions.numbers import whole_number
from headroom.plans import crosswalk, schools, scorecard
from headroom.plans.downloads import land_all_downloads, quarantine_invalid_metrics
from headroom.session import apply_default_settings
from headroom.sources.files import Journal, Location
from headroom.sources.landing import (
    LAYER_SOURCES,
    METRIC_SOURCES,
    LandingStore,
    read_download_folder,
)
from headroom.sources.metric_files import MetricScan, scan_metric_files
from headroom.sources.outputs import write_report
from headroom.sources.shapefiles import ShapefileScan, scan_shapefiles
from headroom.sources.tables import DISTRICT_CODE_COLUMNS, read_table
from headroom.workspace import new_temp_path, run_concurrently

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 10.0


def build_crosswalk_from_scan(scan: ShapefileScan) -> DataFrame:
    """The crosswalk of all areas' shapefiles in the common plane.

    A district's ``fid`` says where it was read: ``<area_id>/<stem>/<record_no>``.
    """

    def select_layer(name: str) -> DataFrame:
        code_expr = "code AS geoid"
        if name in DISTRICT_CODE_COLUMNS:
            code_expr = f"{whole_number('code')} AS {DISTRICT_CODE_COLUMNS[name]}"
        return scan.features.filter(f"in_feet AND source_name = '{name}'").selectExpr(
            "concat_ws('/', area_id, stem, record_no) AS fid", code_expr, "geom"
        )

    base_layers = crosswalk.BaseLayers(*map(select_layer, crosswalk.BaseLayers._fields))
    return crosswalk.build_crosswalk(select_layer("community_districts"), base_layers)


def build_metric_tables(scan: MetricScan) -> scorecard.MetricTables:
    """Prepare the housing, school capacity and transit tables for the scorecard joins."""
    capacity = scan.table("school_capacity").selectExpr(
        "geo_dist", schools.SPARE_SEATS_EXPR
    )
    return scorecard.MetricTables(
        scan.table("housing_units"), capacity, scan.table("transit_access")
    )


def crosswalk_from_shapefiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the four layers and build the district crosswalk directly from their shapefiles.

    Publishes GeoJSON to ``crosswalk``, reports unusable bundles and returns the published rows.
    """
    output_dir = output_dir or new_temp_path(spark, "crosswalk_from_shapefiles")
    store = LandingStore(spark, f"{output_dir}/landing")
    store.land(read_table(spark, data_dir, "source_downloads"), LAYER_SOURCES)
    scan = scan_shapefiles(store.files(LAYER_SOURCES))
    path = f"{output_dir}/crosswalk"
    run_concurrently(
        spark,
        lambda: write_report(scan.unusable(), output_dir, "unusable_shapefiles"),
        lambda: crosswalk.publish_crosswalk(build_crosswalk_from_scan(scan), path),
    )
    return crosswalk.read_crosswalk(spark, path).selectExpr(
        "CAST(substring_index(id, '/', 1) AS bigint) AS area_id", *crosswalk.COLUMNS
    )


class ReadinessPipeline:
    """Three-stage pipeline that builds a scorecard from a download log, writing to ``output_dir``.

    A journal checkpoints the completed stages with a fingerprint of the log. A stage is skipped
    only if it and all earlier stages are checkpointed for the current log and their outputs are
    complete.
    """

    def __init__(self, downloads: DataFrame, output_dir: str, strict: bool = False):
        self.spark = downloads.sparkSession
        self.downloads = downloads
        self.output_dir = output_dir
        self.strict = strict
        self.store = LandingStore(self.spark, f"{output_dir}/landing")
        self.crosswalk = Location(self.spark, f"{output_dir}/crosswalk")
        self.scorecard = Location(self.spark, f"{output_dir}/scorecard")
        self.journal = Journal(Location(self.spark, f"{output_dir}/progress"))

    def land(self) -> None:
        land_all_downloads(self.downloads, self.output_dir)

    def build_crosswalk(self) -> None:
        scan = scan_shapefiles(self.store.files(LAYER_SOURCES))
        valid_bundles = scan.bundles.filter("problem IS NULL AND in_feet")
        *_, crosswalk_df = run_concurrently(
            self.spark,
            lambda: write_report(
                scan.unusable(), self.output_dir, "unusable_shapefiles"
            ),
            lambda: _require_sources(valid_bundles, LAYER_SOURCES),
            lambda: build_crosswalk_from_scan(scan),
        )
        crosswalk.publish_crosswalk(crosswalk_df, self.crosswalk.path)

    def build_scorecard(self) -> None:
        scan = scan_metric_files(self.store.files(METRIC_SOURCES))
        run_concurrently(
            self.spark,
            lambda: quarantine_invalid_metrics(scan, self.output_dir),
            lambda: _require_sources(
                scan.files.filter("size(lacks) = 0"), METRIC_SOURCES
            ),
        )
        scorecard.publish_scorecard(
            self.crosswalk.path,
            build_metric_tables(scan),
            self.scorecard.path,
            self.strict,
        )

    def run(self, retry_seconds: float = RETRY_DELAY_SECONDS) -> list[str]:
        """Run the pending stages and return their names."""
        stages = {
            "land": self.land,
            "crosswalk": self.build_crosswalk,
            "scorecard": self.build_scorecard,
        }
        output_checks = {
            "land": self.store.exists,
            "crosswalk": self.crosswalk.is_finished,
            "scorecard": self.scorecard.is_finished,
        }
        fingerprint = self._fingerprint()
        checkpointed = self._on_record(fingerprint)
        completed = list(
            takewhile(
                lambda name: name in checkpointed and output_checks[name](), stages
            )
        )
        pending = list(stages)[len(completed) :]
        log.info("Stages already finished: %s; to run: %s", completed, pending)
        if pending:
            self._record(fingerprint, completed)
        for name in pending:
            _run_with_retry(name, stages[name], retry_seconds)
            completed.append(name)
            self._record(fingerprint, completed)
        return pending

    def _on_record(self, fingerprint: str) -> list[str]:
        """Return the checkpointed stages, or an empty list if the log or landing store changed."""
        _, entry = self.journal.latest()
        unchanged = (entry.get("inputs"), entry.get("landing")) == (
            fingerprint,
            self.store.version(),
        )
        return entry["finished"] if unchanged else []

    def _record(self, fingerprint: str, completed: list[str]) -> None:
        entry = {
            "inputs": fingerprint,
            "landing": self.store.version(),
            "finished": completed,
        }
        self.journal.append(self.journal.latest()[0], entry)

    def _fingerprint(self) -> str:
        """Fingerprint the log and run mode. Downloads are immutable, so payloads are not read."""
        row_hash = "xxhash64(download_id, area_id, source_name, fetched_at, http_status, file_name)"
        count, digest = self.downloads.selectExpr(
            "count(*)", f"bit_xor({row_hash})"
        ).first()
        return f"{count}:{digest}:{'strict' if self.strict else 'lenient'}"


def _require_sources(valid_files: DataFrame, sources: Sequence[str]) -> None:
    available = valid_files.agg(collect_set("source_name")).first()[0]
    missing = [source for source in sources if source not in available]
    if missing:
        raise MissingInputError(
            f"No usable file has been landed for {', '.join(missing)}"
        )


def _run_with_retry(
    name: str, action: Callable[[], None], delay_seconds: float
) -> None:
    """Run a stage, retrying once unless it fails with a missing input or data quality error."""
    try:
        action()
    except (MissingInputError, DataQualityError):
        raise
    except Exception:
        log.exception(
            "Stage %s failed; trying once more in %s seconds", name, delay_seconds
        )
        time.sleep(delay_seconds)
        action()


def housing_readiness_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Land all downloads, publish the crosswalk and then the scorecard, and return the scorecard.

    A rerun with the same ``output_dir`` resumes after the last completed stage, or starts over if
    new downloads have arrived.
    """
    return _run_pipeline(
        read_table(spark, data_dir, "source_downloads"), output_dir, strict
    )


def housing_readiness_of_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the full pipeline on ZIP and CSV files stored as ``<area_id>/<source_name>/<file>``."""
    return _run_pipeline(
        read_download_folder(apply_default_settings(spark), data_dir),
        output_dir,
        strict,
    )


def _run_pipeline(
    downloads: DataFrame, output_dir: str | None, strict: bool
) -> DataFrame:
    spark = downloads.sparkSession
    pipeline = ReadinessPipeline(
        downloads, output_dir or new_temp_path(spark, "housing_readiness"), strict
    )
    pipeline.run()
    return scorecard.read_scorecard(spark, pipeline.scorecard.path)


JOBS = (crosswalk_from_shapefiles, housing_readiness_run, housing_readiness_of_files)
