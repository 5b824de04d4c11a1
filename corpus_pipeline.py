"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage and the input table
directory. Every stage except the last preserves its input columns. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, crc32, length, lit

from headroom.llm import quality
from headroom.llm.jobs import fit_quality_model, load_training_vocabulary
from headroom.llm.line_dedup import WHITE_SPACE, remove_boilerplate
from headroom.llm.packing import pack_documents
from headroom.llm.secret_scan import redact_secrets
from headroom.llm.simhash import drop_near_duplicates
from headroom.llm.tables import read_documents
from headroom.workspace import scratch, stage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents the quality classifier rejects, including null, empty and blank texts.

    The classifier is trained on the labelled documents in ``sf_dir``. Duplicate rows get the same
    result.
    """
    return docs.filter(
        fit_quality_model(spark, sf_dir).score("text") >= quality.THRESHOLD
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sites, then drop documents whose text is null or blank.

    If a mirrored text would end up blank, the copy with the smallest id is left unchanged.
    Duplicate rows get the same result.
    """
    cleaned_df = remove_boilerplate(docs, spare_originals=True)
    return _with_updated_counts(cleaned_df).filter(
        btrim("text", lit(WHITE_SPACE)) != ""
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    Null and blank texts form a single group. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and null texts stay null."""
    return _with_updated_counts(docs.withColumn("text", redact_secrets("text")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per chunk, with token ids and sequence position.

    A null or empty text yields only the end token. Duplicate rows are packed separately.
    """
    return pack_documents(docs, load_training_vocabulary()).withColumn(
        "ids_crc32", crc32("ids")
    )


def _with_updated_counts(docs: DataFrame) -> DataFrame:
    count_cols = (
        {"n_chars": length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    )
    return docs.withColumns(count_cols)


STAGES = [
    ("quality_classifier", keep_good),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_copy),
    ("secret_scans", blank_out_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to the shared directory as Parquet and read back, so losing an
    executor only recomputes part of one stage. Intermediate outputs are deleted at the end.
    """
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch(spark) as materialize:
        for _, stage_fn in cleaning_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))
