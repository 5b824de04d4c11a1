"""Line-level deduplication: remove boilerplate lines that appear on many distinct sites.

Raw line frequency is a poor signal because one site can repeat a line any number of times. Instead,
a HyperLogLog sketch estimates the distinct sites per line hash. Sketches are merged map-side before
the shuffle, so even a line in a third of all documents costs only one small row per task. Estimates
far from the threshold are used directly; the few lines near it get an exact distinct count.

Text is split on line feeds, and lines are compared by a 64-bit hash after trimming whitespace.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    btrim,
    col,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from headroom.operators.keyed import aggregate
from headroom.workspace import scratch, stage, estimate_num_tasks

MIN_SITES = 10
# A sketch has at most 2 ** SKETCH_BITS registers, giving a standard error of 1.6%.
SKETCH_BITS = 12
# Estimates within this many standard errors (plus one site) of the threshold get an exact count.
STANDARD_ERROR_MARGIN = 6

WHITE_SPACE = " \t\n\v\f\r"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    sketch_bits: int = SKETCH_BITS,
    count_as: str | None = None,
    spare_originals: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from each document's ``text``.

    All rows and other columns are preserved. If set, ``count_as`` names a column to add or replace
    with the number of removed lines. Blank lines are never removed. Null text stays null, and text
    that is entirely boilerplate becomes empty. Null sites are not counted, but their documents are
    still cleaned, as are rows with a duplicate or null ``doc_id``.

    A text mirrored on enough sites is entirely boilerplate, so every copy becomes blank. Set
    ``spare_originals`` to leave the copy with the smallest ``doc_id`` unchanged.
    """
    # Including doc_id in the join key spreads copies of a text across tasks to avoid skew.
    # Rows with the same key are cleaned identically.
    doc_key = xxhash64(docs["doc_id"], docs["text"])
    lines = split(docs["text"], "\n")
    occurrences_df = docs.select(
        doc_key.alias("doc_key"),
        when(docs[site_col].isNotNull(), xxhash64(docs[site_col])).alias("site"),
        explode_outer(transform(lines, _line_hash)).alias("line_hash"),
    )
    with scratch(docs.sparkSession) as materialize:
        occurrences_df = materialize(occurrences_df.filter("line_hash IS NOT NULL"))
        boilerplate_df = find_cross_site_lines(occurrences_df, min_sites, sketch_bits)
        matched_df = occurrences_df.join(boilerplate_df, "line_hash", "left_semi")
        removals_df = aggregate(
            matched_df, ["doc_key"], "collect_set(line_hash) AS hashes"
        )
        num_tasks = estimate_num_tasks(docs.sparkSession, occurrences_df.count())
        if spare_originals:
            removals_df = materialize(removals_df.coalesce(num_tasks))
            originals_df = _find_originals(
                materialize(
                    _summarize_removals(docs, doc_key, site_col, removals_df).coalesce(
                        num_tasks
                    )
                )
            )
            removals_df = removals_df.join(
                originals_df.hint("shuffle_hash"), "doc_key", "left_anti"
            )
        removals_df = stage(removals_df.coalesce(num_tasks))

    def should_keep(line: Column) -> Column:
        return ~array_contains(removals_df["hashes"], _line_hash(line)).eqNullSafe(True)

    has_removals = removals_df["hashes"].isNotNull()
    kept_lines = F.filter(lines, should_keep)
    updated_cols = {
        "text": when(has_removals, array_join(kept_lines, "\n")).otherwise(docs["text"])
    }
    if count_as:
        updated_cols[count_as] = (
            when(has_removals, size(lines) - size(kept_lines)).otherwise(0).cast("long")
        )
    # Removals grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    joined_df = docs.join(
        removals_df.hint("shuffle_hash"), doc_key == removals_df["doc_key"], "left"
    )
    return joined_df.withColumns(updated_cols).drop(
        removals_df["doc_key"], removals_df["hashes"]
    )


def find_cross_site_lines(
    occurrences_df: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return each ``line_hash`` that occurs with at least ``min_sites`` distinct ``site`` values.

    ``sites`` is the distinct count: exact if ``is_exact``, otherwise estimated. The input is
    scanned twice.
    """
    error_margin = 1 + min_sites * STANDARD_ERROR_MARGIN * 1.04 / 2 ** (sketch_bits / 2)
    sketch = hll_sketch_agg("site", sketch_bits)
    estimates_df = occurrences_df.groupBy("line_hash").agg(
        hll_sketch_estimate(sketch).alias("sites")
    )
    num_tasks = estimate_num_tasks(occurrences_df.sparkSession, occurrences_df.count())
    with scratch(occurrences_df.sparkSession) as materialize:
        estimates_df = materialize(
            estimates_df.filter(col("sites") >= min_sites - error_margin).coalesce(
                num_tasks
            )
        )
        is_above_margin = col("sites") > min_sites + error_margin
        borderline_df = occurrences_df.join(
            estimates_df.filter(~is_above_margin), "line_hash", "left_semi"
        )
        agg_exprs = "count(DISTINCT site) AS sites", "true AS is_exact"
        exact_df = aggregate(borderline_df, ["line_hash"], *agg_exprs)
        approx_df = estimates_df.filter(is_above_margin).withColumn(
            "is_exact", lit(False)
        )
        return stage(
            exact_df.filter(col("sites") >= min_sites)
            .unionByName(approx_df)
            .coalesce(num_tasks)
        )


def _summarize_removals(
    docs: DataFrame, doc_key: Column, site_col: str, removals_df: DataFrame
) -> DataFrame:
    """Enrich each document's removals with a content hash (``body``) and an ``is_emptied`` flag."""
    line_hashes = array_compact(transform(split(docs["text"], "\n"), _line_hash))
    hashed_df = docs.select(doc_key, "doc_id", docs[site_col], line_hashes).toDF(
        "doc_key", "id", "site", "lines"
    )
    content_hashes_df = hashed_df.selectExpr(
        "doc_key",
        "id",
        "site",
        "xxhash64(lines) AS body",
        "size(array_distinct(lines)) AS n",
    )
    joined_df = content_hashes_df.join(removals_df.hint("shuffle_hash"), "doc_key")
    return joined_df.selectExpr("*", "n = size(hashes) AS is_emptied")


def _find_originals(summary_df: DataFrame) -> DataFrame:
    """Return the ``doc_key`` of the first copy of each mirrored text that would become blank.

    Mirrors are detected in two ways: documents on multiple sites have identical lines, or a line
    occurs only in emptied documents (which catches copies wrapped in different boilerplate). A
    single page made up of other pages' boilerplate matches neither rule. Null IDs sort last.
    """
    first_copy_agg = "min_by(doc_key, struct(id IS NULL, id, doc_key)) AS doc_key"
    by_content_df = aggregate(
        summary_df.filter("is_emptied"),
        ["body"],
        first_copy_agg,
        "min(site) < max(site) stays",
    )
    doc_lines_df = summary_df.selectExpr(
        "doc_key", "id", "is_emptied", "explode(hashes) AS line_hash"
    )
    by_line_df = aggregate(
        doc_lines_df, ["line_hash"], first_copy_agg, "every(is_emptied) stays"
    )
    return by_content_df.union(by_line_df).filter("stays").select("doc_key").distinct()


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, or return null if it is blank."""
    trimmed = btrim(line, lit(WHITE_SPACE))
    return when(trimmed != "", xxhash64(trimmed))
