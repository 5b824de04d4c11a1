"""Jobs that run each operator on a full corpus table and return compact, comparable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from headroom.llm import bpe, quality, toxicity
from headroom.llm.best_fit import pack_best_fit
from headroom.llm.license_templates import BASE_PHRASES
from headroom.llm.licenses import scan_licenses
from headroom.llm.line_dedup import MIN_SITES, remove_boilerplate
from headroom.llm.minhash import MinHash
from headroom.llm.packing import (
    SEQUENCE_TOKENS,
    assemble_sequences,
    tokenize_and_chunk,
    pack_documents,
)
from headroom.llm.secret_rules import BASE_RULES
from headroom.llm.secret_scan import find_secrets
from headroom.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, find_near_duplicate_groups
from headroom.llm.tables import read_documents, read_embeddings, read_labels
from headroom.llm.top_k import quantize, top_k
from headroom.llm.vocabulary import (
    Vocabulary,
    read_ranks,
    read_tokenizer_json,
    get_tokenizer_path,
)

TRAINING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Holdout sets: these documents' labels are excluded from training and reserved for evaluation.
QUALITY_HOLDOUT_FILTER = "crc32(CAST(doc_id AS string)) % 4 = 2"
TOXICITY_HOLDOUT_FILTER = "crc32(CAST(doc_id AS string)) % 5 = 0"


def line_dedup(
    spark: SparkSession, data_dir: str, min_sites: int = MIN_SITES
) -> DataFrame:
    """Remove lines shared by many sites and return each cleaned text and its removed line count."""
    docs = read_documents(spark, data_dir)
    cleaned_df = remove_boilerplate(docs, min_sites, count_as="n_removed_lines")
    return cleaned_df.select("doc_id", "text", "n_removed_lines")


def simhash_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups_df.withColumn("fingerprint", to_hex64(col("fingerprint")))


def best_fit_packing(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a position in a training sequence."""
    docs = read_documents(spark, data_dir)
    chunks_df = tokenize_and_chunk(
        docs, load_training_vocabulary(tokenizer_dir), capacity
    )
    checksums_df = chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_best_fit(checksums_df, capacity)


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Build packed training sequences with their token IDs and document start offsets."""
    docs = read_documents(spark, data_dir)
    return assemble_sequences(
        pack_documents(docs, load_training_vocabulary(tokenizer_dir), capacity)
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = quality.THRESHOLD
) -> DataFrame:
    """Return each document's quality score (0 to 1) and predicted label."""
    score = fit_quality_model(spark, data_dir).score("text")
    return _predict_holdout(
        read_documents(spark, data_dir), QUALITY_HOLDOUT_FILTER, score, threshold
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_documents(spark, data_dir)
    labels = _read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT_FILTER)
    score = toxicity.train_toxicity_model(docs, labels).score("text")
    return _predict_holdout(docs, TOXICITY_HOLDOUT_FILTER, score, threshold)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's MinHash fingerprint for storage and later comparison."""
    fingerprint = MinHash().fingerprint("text").alias("fingerprint")
    return read_documents(spark, data_dir).select("doc_id", fingerprint)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    vocabulary = read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir))
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", bpe.encode("text", vocabulary).alias("ids")).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        expr("sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of base phrase matches.

    ``labels`` covers all notices, and ``score`` is the highest notice score, or 0 if there are
    none. The other match columns cover only the base phrases.
    """
    base_names = [template.name for template in BASE_PHRASES]
    base_notices = F.filter(
        "notices", lambda notice: notice["template"].isin(base_names)
    )
    scanned_df = scan_licenses(read_documents(spark, data_dir))
    return scanned_df.withColumn("base", base_notices).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS bigint) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(notices.label)), ',') AS labels",
        "coalesce(array_max(notices.score), 0D) AS score",
    )


def top_k_search(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Return the top ``k`` embeddings by inner product for each query vector.

    Queries are the embeddings whose ID is a multiple of ``query_step``. Vectors are quantized to
    integer units of 1/256 before scoring.
    """
    embeddings_df = read_embeddings(spark, data_dir)
    vectors_df = embeddings_df.select("vec_id", quantize("embedding").alias("vector"))
    return top_k(vectors_df.filter(col("vec_id") % query_step == 0), vectors_df, k)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base kinds.

    Spans cover the full match, so the span of an assignment starts at the variable name.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    secret_spans = find_secrets("text", whole_matches=True)
    scanned_df = read_documents(spark, data_dir).select(
        "doc_id", secret_spans.alias("found")
    )
    return scanned_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on labelled documents outside the holdout set."""
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT_FILTER)
    return quality.train_quality_model(read_documents(spark, data_dir), labels)


def load_training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used to tokenize training sequences."""
    return read_tokenizer_json(get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir))


def to_hex64(value: Column) -> Column:
    """Format a bigint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(value)), 16, "0")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout_filter: str
) -> DataFrame:
    labels = read_labels(spark, data_dir).filter(f"NOT ({holdout_filter})")
    return labels.selectExpr("doc_id", f"{label_col} AS label")


def _predict_holdout(
    docs: DataFrame, holdout_filter: str, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", expr(holdout_filter).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


JOBS = (
    line_dedup,
    simhash_groups,
    best_fit_packing,
    training_sequences,
    quality_scores,
    toxicity_scores,
    document_fingerprints,
    bpe_round_trip,
    license_scan,
    top_k_search,
    secret_scan,
)
