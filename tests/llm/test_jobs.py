"""Test each job on the generated corpus against SQL, reference code or held-out labels."""

import zlib
from hashlib import sha256

import pytest

from headroom.llm import jobs, jobs_sql
from headroom.llm.vocabulary import read_ranks, get_tokenizer_path
from tests.llm.support import read_column_by_doc_id
from tests.llm.test_bpe import build_tiktoken_encoding
from tests.llm.test_packing import count_sequences, reference_pieces, reference_best_fit
from tests.llm.test_secret_scan import plain_spans
from tests.llm.test_simhash import reference_fingerprint, reference_groups
from tests.support.compare import run_sql


@pytest.fixture(scope="module")
def texts(tables_dir) -> dict[int, str]:
    raw_texts = read_column_by_doc_id(tables_dir, "documents", "text")
    return {doc_id: text or "" for doc_id, text in raw_texts.items()}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.line_dedup, jobs_sql.LINE_DEDUP),
        (jobs.top_k_search, jobs_sql.TOP_K_SEARCH),
        (jobs.license_scan, jobs_sql.BASE_LICENSE_PHRASES),
    ],
    ids=["line_dedup", "top_k_search", "license_scan"],
)
def test_jobs_match_reference_sql(spark, tables_dir, job, sql):
    expected = run_sql(tables_dir, sql)
    actual = job(spark, tables_dir).select(expected.column_names).toArrow()
    sort_keys = [(name, "ascending") for name in expected.column_names]
    assert (
        actual.sort_by(sort_keys).to_pylist()
        == expected.sort_by(sort_keys).to_pylist()
        != []
    )


def test_simhash_groups(spark, tables_dir, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = reference_groups(fingerprints, 3)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(texts)
    ]
    assert sorted(jobs.simhash_groups(spark, tables_dir).collect()) == expected


def test_best_fit_packing(spark, tables_dir, texts):
    rows = jobs.best_fit_packing(spark, tables_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(texts.items(), 2048)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    reference_count = reference_best_fit([row.length for row in rows], 2048)
    assert count_sequences(rows, 2048) <= 1.005 * reference_count + 1


def test_bpe_round_trip(spark, tables_dir, texts):
    encoding = build_tiktoken_encoding(
        read_ranks(get_tokenizer_path(jobs.MULTILINGUAL_RANKS))
    )
    token_ids = {
        doc_id: encoding.encode_ordinary(text) for doc_id, text in texts.items()
    }
    assert sorted(jobs.bpe_round_trip(spark, tables_dir).collect()) == [
        (
            doc_id,
            len(token_ids[doc_id]),
            digest(",".join(map(str, token_ids[doc_id]))),
            digest(text),
        )
        for doc_id, text in sorted(texts.items())
    ]


def test_secret_scan(spark, tables_dir, texts):
    rows = jobs.secret_scan(spark, tables_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = plain_spans(texts[row.doc_id], whole_matches=True)
        kinds = [kind for kind, _, _ in spans]
        assert row[1:4] == tuple(map(kinds.count, ["assign", "access", "hex"]))
        assert row.base_sha256 == digest(
            ",".join("{}:{}:{}".format(*span) for span in spans)
        )


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    # These are fake credentials for testing.
    texts = [f"😀 Token = '{'0a' * 12}' secret:short", f"api_key:AKIA{'X' * 16}", None]
    docs = spark.createDataFrame(enumerate(texts, 1), "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    first_spans = "assign:2:35,hex:11:35"
    second_spans = "assign:0:28,access:8:28"
    assert sorted(jobs.secret_scan(spark, str(tmp_path)).collect()) == [
        (1, 1, 0, 1, digest(first_spans), first_spans),
        (2, 1, 1, 0, digest(second_spans), second_spans),
        (3, 0, 0, 0, digest(""), ""),
    ]


def test_equal_texts_have_equal_fingerprints(spark, tables_dir, texts):
    rows = jobs.document_fingerprints(spark, tables_dir).collect()
    pairs = {(texts[row.doc_id], tuple(row.fingerprint)) for row in rows}
    assert len(rows) == len(texts) and len(pairs) == len(set(texts.values()))


@pytest.mark.parametrize(
    "job, label, folds, fold, threshold",
    [
        (jobs.quality_scores, "quality", 4, 2, 0.7),
        (jobs.toxicity_scores, "toxic", 5, 0, 0.5),
    ],
)
def test_classifier_recall_on_held_out_labels(
    spark, tables_dir, texts, job, label, folds, fold, threshold
):
    rows = job(spark, tables_dir).collect()
    labels = read_column_by_doc_id(tables_dir, "labels", label)
    assert len(rows) == len(texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    for true_label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == true_label
        ]
        assert predictions.count(true_label) >= 0.8 * len(predictions) > 0
