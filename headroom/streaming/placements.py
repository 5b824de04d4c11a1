"""Streaming spatial join of updated district boundaries from incoming GeoJSON documents."""

from pyspark.sql import DataFrame, SparkSession

from headroom.operators.grid import Grid
from headroom.operators.outlines import to_centroids
from headroom.operators.spatial_join import join_points_to_polygons
from headroom.plans.boundaries import validate_and_quarantine
from headroom.plans.crosswalk import BaseLayers
from headroom.sources.boundary_documents import FEATURE_KEY
from headroom.sources.stored_table import StoredTable, key_range_expr
from headroom.sources.tables import stream_table
from headroom.streaming.runner import catch_up, deduplicate_stream
from headroom.workspace import new_temp_path

_PLACEMENTS = """update_id bigint, feature_no int, boro_cd bigint, effective_at timestamp_ntz,
    school_dist bigint, coun_dist bigint, geoid string, batch_id bigint"""


def stream_boundary_placement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each new geometry's school district, council district and block to ``placements``.

    Documents are deduplicated by ``update_id``. Malformed or invalid records are quarantined
    under ``batches/<batch_id>``. Returns all placements written so far.
    """
    output_dir = output_dir or new_temp_path(spark, "stream_boundary_placement")
    table = StoredTable(
        spark, f"{output_dir}/placements", _PLACEMENTS, key_range_expr("batch_id", 1)
    )
    layers = BaseLayers.read(spark, data_dir).outlines()
    grid = Grid.fit(*layers)

    def process_batch(documents: DataFrame, batch_id: int) -> None:
        valid_df = validate_and_quarantine(
            documents, f"{output_dir}/batches/{batch_id}"
        ).filter("verdict = 'ok'")
        centroids = to_centroids(
            valid_df.select(*FEATURE_KEY, "boro_cd", "effective_at", "geom")
        )
        batch_id_expr = f"{batch_id}L AS batch_id"
        placements = join_points_to_polygons(
            centroids, *layers, grid=grid, few_points=True
        ).selectExpr("*", batch_id_expr)
        table.replace(spark.range(1).selectExpr(batch_id_expr), placements)

    updates = stream_table(spark, data_dir, "boundary_updates", files_per_batch)
    catch_up(deduplicate_stream(updates, "update_id"), process_batch, output_dir)
    return table.vacuum().read().drop("batch_id")


JOBS = (stream_boundary_placement,)
