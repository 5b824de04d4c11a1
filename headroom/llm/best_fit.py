"""Best-fit bin packing in bulk-synchronous passes.

Each pass processes the pending items and the gaps (free space at the end of each sequence):

1. Range-sort items and gaps together by descending size, with gaps before items of equal size.
2. Open new empty sequences, using a lower bound on how many the pending items need. The first pass
   only counts items over half the maximum item length, so shorter items try to fit alongside them.
3. Match items to gaps. An item's best fit is its successor, the smallest gap that can hold it. In
   sort order, this is the top of a stack where every gap pushes and every item pops. The stack is
   never materialized: each row computes its stack height (``level``), and an item takes the gap
   most recently pushed at that level. When several items share a successor, the first in sort
   order gets it, the second gets the next larger gap, and so on. Items that find the stack empty
   are deferred to the next pass.
4. Subtract the sizes of the placed items from their gaps.

A gap that can hold several of the largest items that fit it is pushed that many times, so short
items need a few passes in total rather than one each. Only row counts per size and partition are
collected to the driver: at most twice the capacity plus the number of partitions in rows.
"""

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    desc_nulls_last,
    explode_outer,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from headroom.operators.keyed import aggregate
from headroom.workspace import scratch, stage, estimate_num_tasks

# Approximate limit on gap pushes per input row in a pass, which bounds the shuffle size.
PUSHES_PER_ROW = 4


def pack_best_fit(
    items: DataFrame, capacity: int, length_col: str = "length"
) -> DataFrame:
    """Assign each row of ``items`` a ``sequence_id`` and an ``offset``, contiguous from 0.

    No sequence exceeds ``capacity``. Ties are broken by the other columns, which are shuffled in
    every pass and should be few and sortable. Existing ``sequence_id`` and ``offset`` columns are
    overwritten. Duplicate rows are placed separately. Rows whose length is null, less than 1 or
    greater than the capacity cannot be placed and get nulls in both columns.
    """
    spark = items.sparkSession
    items = items.drop("sequence_id", "offset")
    fits = col("size").between(1, capacity).eqNullSafe(True)
    with scratch(spark) as materialize:
        size = items[length_col].cast("bigint").alias("size")
        null_id = lit(None).cast("bigint")
        input_df = materialize(
            items.select(size, null_id.alias("sequence_id"), struct("*").alias("item"))
        )
        # Each row is either a pending item (null sequence_id) or a gap (null item).
        pending_df, num_sequences, placed_dfs = input_df.where(fits), 0, []
        num_tasks = estimate_num_tasks(spark, input_df.count())
        while True:
            sorted_df = materialize(
                _range_partition_and_sort(pending_df).coalesce(num_tasks)
            )
            runs = _collect_run_counts(sorted_df, num_tasks)
            sizing_runs = (
                runs if num_sequences else runs[2 * runs["size"] > runs["size"].max()]
            )
            num_opened = _min_additional_sequences(sizing_runs, capacity)
            new_gaps_df = _empty_sequences(spark, num_sequences, num_opened, capacity)
            sorted_df = sorted_df.unionByName(new_gaps_df, allowMissingColumns=True)
            heights, num_unmatched = _compute_stack_heights(runs, num_opened, capacity)
            matches_df = materialize(
                _match_items_to_gaps(sorted_df, heights).coalesce(num_tasks)
            )
            placed_dfs.append(matches_df.where("sequence_id IS NOT NULL"))
            if not num_unmatched:
                break
            num_sequences, num_tasks = num_sequences + num_opened, estimate_num_tasks(
                spark, runs["rows"].sum()
            )
            min_item_size = int(runs["size"][~runs["is_gap"]].min())
            gaps_df = (
                _remaining_gaps(sorted_df, placed_dfs[-1])
                .where(col("size") >= min_item_size)
                .coalesce(num_tasks)
            )
            pending_df = matches_df.where("sequence_id IS NULL").unionByName(
                gaps_df, allowMissingColumns=True
            )
        window_spec = (
            "PARTITION BY sequence_id ORDER BY size DESC, item ROWS UNBOUNDED PRECEDING"
        )
        offset = expr(f"sum(size) OVER ({window_spec}) - size")
        packed_df = reduce(DataFrame.unionByName, placed_dfs).withColumn(
            "offset", offset
        )
        result_df = packed_df.unionByName(
            input_df.where(~fits), allowMissingColumns=True
        )
        return stage(result_df.select("item.*", "sequence_id", "offset"))


def _range_partition_and_sort(df: DataFrame) -> DataFrame:
    """Sort globally and add ``place``, an increasing id that is consecutive within a ``part``."""
    sort_cols = [desc("size"), desc_nulls_last("sequence_id"), asc("item")]
    return (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )


def _collect_run_counts(sorted_df: DataFrame, num_tasks: int) -> pd.DataFrame:
    """Collect each run's start position (``first``) and row count (``rows``), in sort order.

    A run is a group of consecutive rows with the same ``part``, ``size`` and ``is_gap``.
    """
    flagged_df = sorted_df.selectExpr(
        "part", "size", "place", "sequence_id IS NOT NULL AS is_gap"
    )
    runs_df = aggregate(
        flagged_df,
        ["part", "size", "is_gap"],
        "min(place) AS first",
        "count(*) AS rows",
    )
    return runs_df.coalesce(num_tasks).toArrow().to_pandas().sort_values("first")


def _min_additional_sequences(run_counts: pd.DataFrame, capacity: int) -> int:
    """Return a lower bound on the new sequences needed; 0 only if the longest item fits a gap.

    Items of at least a given size can only use gaps of at least that size. Any excess over those
    gaps, by volume or by count, requires new sequences.
    """

    def suffix_sums(runs: pd.DataFrame, weights: pd.Series) -> np.ndarray:
        totals = np.zeros(capacity + 1, np.int64)
        np.add.at(totals, runs["size"].to_numpy(), weights.to_numpy())
        return totals[::-1].cumsum()[::-1]

    runs_by_type = run_counts[~run_counts["is_gap"]], run_counts[run_counts["is_gap"]]
    item_counts, gap_counts = (suffix_sums(runs, runs["rows"]) for runs in runs_by_type)
    item_volume, gap_volume = (
        suffix_sums(runs, runs["rows"] * runs["size"]) for runs in runs_by_type
    )
    volume_bound = -((gap_volume - item_volume).min() // capacity)
    count_bounds = [
        -((gap_counts[s::s].sum() - item_counts[s]) // (capacity // s))
        for s in set(runs_by_type[0]["size"])
    ]
    return int(max(0, volume_bound, *count_bounds))


def _empty_sequences(
    spark: SparkSession, first_id: int, count: int, capacity: int
) -> DataFrame:
    """Create ``count`` full-capacity gaps, positioned before all sorted rows."""
    return spark.range(count).selectExpr(
        f"{int(capacity)}L AS size",
        f"{first_id} + id AS sequence_id",
        f"id - {count} AS place",
    )


def _compute_stack_heights(
    run_counts: pd.DataFrame, num_opened: int, capacity: int
) -> tuple[pa.Table, int]:
    """Compute the stack ``height`` before each run and the ``step`` that each of its rows adds.

    Newly opened sequences come first, as a run with partition id -1. Also returns the number of
    items that will find the stack empty and remain unmatched.
    """
    new_run = {
        "part": -1,
        "size": capacity,
        "is_gap": True,
        "first": -num_opened,
        "rows": num_opened,
    }
    part, size, is_gap, first, rows = (
        np.append(new_run[name], run_counts[name]) for name in new_run
    )
    item_sizes = np.unique(np.append(size[~is_gap], 0))
    longest_fitting = item_sizes[item_sizes.searchsorted(size, "right") - 1]
    max_pushes = PUSHES_PER_ROW * rows.sum() // max(rows[is_gap].sum(), 1)
    pushes = np.minimum(size // np.maximum(longest_fitting, 1), max_pushes) * (
        longest_fitting > 0
    )
    step = np.where(is_gap, pushes, -1)
    end_height = np.cumsum(step * rows)
    column_names = ["part", "size", "is_gap", "first", "step", "height"]
    heights = pa.table(
        [part, size, is_gap, first, step, end_height - step * rows], column_names
    )
    return heights, max(-end_height.min(), 0)


def _match_items_to_gaps(sorted_df: DataFrame, heights: pa.Table) -> DataFrame:
    """Return each item with the ``sequence_id`` of its matched gap, or null if unmatched.

    Rows of a given size cross each level at most once going up and once going down. A window
    partition therefore has at most ``2 * capacity`` rows, however many items share a length.
    """
    runs_df = broadcast(sorted_df.sparkSession.createDataFrame(heights))
    levels_df = (
        sorted_df.fillna({"part": -1})
        .selectExpr("*", "sequence_id IS NOT NULL AS is_gap")
        .join(runs_df, ["part", "size", "is_gap"])
        .where("step != 0")
        .selectExpr("*", "height + (place - first) * step AS below")
        .selectExpr(
            "*", "IF(is_gap, sequence(below + 1, below + step), array(below)) AS levels"
        )
        .withColumn("level", explode_outer("levels"))
    )
    matched_id = (
        "lag(sequence_id) OVER (PARTITION BY level ORDER BY place) AS sequence_id"
    )
    return levels_df.selectExpr("size", matched_id, "item").where("item IS NOT NULL")


def _remaining_gaps(sorted_df: DataFrame, placed_df: DataFrame) -> DataFrame:
    gaps_df = sorted_df.where("sequence_id IS NOT NULL").select("sequence_id", "size")
    deltas_df = gaps_df.union(placed_df.selectExpr("sequence_id", "-size"))
    return aggregate(deltas_df, ["sequence_id"], "sum(size) AS size")
