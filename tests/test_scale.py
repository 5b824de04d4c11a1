"""Tests that physical plans are suitable for large and skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from headroom.functions.geometry import GEOM_TYPE
from headroom.operators.keyed import aggregate, skew_safe_join
from headroom.operators.spatial_join import join_points_to_polygons
from headroom.plans import blocks, overlays, schools, scorecard, transit
from tests.support.plans import get_final_plan, settings
from tests.support.shapes import square

# Lower the thresholds so that a few hundred kilobytes behave like gigabytes on a cluster.
SCALED_DOWN_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.mark.parametrize(
    "job",
    [
        scorecard.district_metrics,
        blocks.block_crosswalk,
        overlays.district_school_overlay,
        transit.job_access_scores,
    ],
)
def test_core_jobs_avoid_non_equi_joins_python_udfs_and_single_partitions(
    spark, town_dir, job
):
    plan = get_final_plan(job(spark, town_dir))
    assert not re.findall(
        "NestedLoop|Cartesian|SinglePartition|Python|InArrow|InPandas", plan
    )


def test_predicate_pushdown_and_column_pruning(spark, town_dir):
    plan = get_final_plan(schools.spare_seats(spark, town_dir))
    assert "GreaterThan(data_as_of" in plan and "remarks" not in plan


def test_points_are_shuffled_once_and_polygons_are_never_broadcast(spark, town_dir):
    square_layer = spark.createDataFrame(
        [(1, square(0, 0, 9))], f"fid int, geom {GEOM_TYPE}"
    )
    layers = (square_layer.withColumnRenamed("fid", name) for name in "abc")
    plan = get_final_plan(
        join_points_to_polygons(blocks.read_block_centroids(spark, town_dir), *layers)
    )
    assert plan.count("hashpartitioning(cell_x") == 1 and "Broadcast" not in plan


def test_lookup_join_splits_skewed_key(spark):
    skewed_df = spark.range(0, 150_000, 1, 8).selectExpr(
        "xxhash64(id)", "IF(id % 3 = 0, 0, id) AS key"
    )
    with settings(spark, SCALED_DOWN_SPARK_CONF):
        joined_df = skew_safe_join(
            skewed_df, aggregate(skewed_df, ["key"], "count(*) AS n"), "key"
        )
        assert "skew=true" in get_final_plan(joined_df.agg(F.max(struct("*"))))


def test_spatial_join_splits_skewed_cell(spark):
    points_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS id", "IF(id % 3 = 0, 5D, id) AS x", "5D AS y"
    )
    rows = [(k, square(10 * k, 0, 10)) for k in range(100)]
    layer_df = spark.createDataFrame(rows, f"fid int, geom {GEOM_TYPE}")
    with settings(spark, SCALED_DOWN_SPARK_CONF):
        joined_df = join_points_to_polygons(
            points_df, layer_df, layer_df.withColumnRenamed("fid", "again")
        )
        assert "skew=true" in get_final_plan(joined_df.agg(F.max(struct("*"))))
