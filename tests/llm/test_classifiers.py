"""Tests for the quality and toxicity classifiers. All junk text and insults are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from headroom.llm import quality, toxicity
from headroom.llm.chain_crf import compute_marginals
from headroom.llm.line_features import extract_line_features, with_context_features
from headroom.llm.training import collect_labelled_sample
from tests.llm.support import EDGE_CASE_TEXTS, random_sentence, values

LABELS_SCHEMA = "doc_id bigint, label int"
INSULTS = ["zwonkhead", "quibbleworm", "plomphwit"]


def make_clean_line(rng: random.Random) -> str:
    return random_sentence(rng, rng.randint(15, 40))


def make_junk_line(rng: random.Random) -> str:
    return "!! ".join(make_clean_line(rng).upper().split())


@pytest.fixture(scope="module")
def quality_model():
    rng = random.Random(13)
    clean_texts = [
        "\n".join(make_clean_line(rng) for _ in range(rng.randint(1, 6)))
        for _ in range(80)
    ]
    junk_texts = [
        "\n".join([random_sentence(rng, 5), *(make_junk_line(rng) for _ in range(4))])
        for _ in range(30)
    ]
    return quality.fit(pa.array(clean_texts + junk_texts), np.repeat([1, 0], [80, 30]))


@pytest.fixture(scope="module")
def toxicity_model():
    rng = random.Random(14)
    clean_texts = [random_sentence(rng, rng.randint(10, 200)) for _ in range(200)]
    toxic_texts = [
        " ".join([random_sentence(rng, 80), *rng.choices(INSULTS, k=2)])
        for _ in range(40)
    ]
    return toxicity.fit(
        pa.array(clean_texts + toxic_texts), np.repeat([0, 1], [200, 40])
    )


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(coupling):
    chain_lengths = np.array([1, 7, 2, 10])
    unary_scores = np.random.default_rng(15).normal(scale=3, size=chain_lengths.sum())
    positive_probs, agreement_probs = [], []
    for chain in np.split(unary_scores, chain_lengths.cumsum()[:-1]):
        labellings = np.array(list(product((0, 1), repeat=len(chain))))
        same_label = np.diff(labellings) == 0
        weights = np.exp(labellings @ chain + coupling * same_label.sum(axis=1))
        positive_probs += [*(weights @ labellings / weights.sum())]
        agreement_probs += [0, *(weights @ same_label / weights.sum())]
    np.testing.assert_allclose(
        compute_marginals(unary_scores, coupling, chain_lengths),
        [positive_probs, agreement_probs],
        atol=1e-12,
    )


def test_context_features_use_adjacent_lines_within_document():
    lines = extract_line_features(pa.array(["a\nBB 7\nc.", "other"]), pa.array(["a"]))
    current, previous, following = np.hsplit(with_context_features(lines)[:, 1:], 3)
    assert (previous[1:3] == current[:2]).all() and (
        following[:2] == current[1:3]
    ).all()
    assert not previous[[0, 3]].any() and not following[[2, 3]].any()


def test_quality_is_the_length_weighted_mean_of_line_marginals(
    documents, quality_model
):
    rng = random.Random(16)
    lines = [
        *(make_clean_line(rng) for _ in range(6)),
        *(make_junk_line(rng) for _ in range(4)),
    ]
    docs = documents(
        enumerate("\n".join(subset) for subset in (lines, lines[:6], lines[6:]))
    )
    mixed_score, clean_score, junk_score = values(docs, quality_model.score("text"))
    line_scores = values(docs, quality_model.line_scores("text"))[0]
    assert (
        min(*line_scores[:5], clean_score) > 0.9
        and max(*line_scores[7:], junk_score) < 0.1
    )
    assert mixed_score == pytest.approx(
        np.average(line_scores, weights=list(map(len, lines)))
    )


def test_toxicity_model_detects_unseen_misspellings(toxicity_model):
    text = random_sentence(random.Random(17), 40)
    suffixes = [
        "",
        "ZWONKHEAD! plomphwit",
        "zwonkhed quibblewurm",
        "xzwonkheads plomphwitt",
    ]
    clean_score, *toxic_scores = toxicity_model.probabilities(
        pa.array(f"{text} {s}" for s in suffixes)
    ).tolist()
    assert clean_score < 0.1 and min(toxic_scores) > 0.5


def test_scores_edge_case_texts(documents, quality_model, toxicity_model):
    rng = random.Random(18)
    long_text = (
        "\n".join(make_clean_line(rng) for _ in range(70_000 // 25)) + "\n" * 70_000
    )
    docs = documents((None, text) for text in [*EDGE_CASE_TEXTS, long_text, long_text])
    quality_scores, toxicity_scores = (
        values(docs, model.score("text")) for model in (quality_model, toxicity_model)
    )
    assert (
        quality_scores[:4] == [0, 0, 0, 0]
        and quality_scores[-2] == pytest.approx(quality_scores[-1])
        and 0.9 < quality_scores[-1]
    )
    assert all(0 <= score <= 1 for score in quality_scores) and all(
        0 <= score < 0.5 for score in toxicity_scores
    )
    for model in (quality_model, toxicity_model):
        assert values(documents([]), model.score("text")) == []
        assert values(documents([(1, None)]), model.score("text"))[0] < 0.5


def test_sample_is_bounded_and_excludes_invalid_or_conflicting_rows(spark, documents):
    rows = [(n, f"text {n:03d}") for n in range(100)]
    edge_case_rows = [
        (100, None),
        (101, "both"),
        (102, "both"),
        (None, "no id"),
        (103, "?"),
        (0, "text 000"),
    ]
    label_rows = [(n, int(n >= 3)) for n in range(100)] + [
        (100, 0),
        (101, 0),
        (102, 1),
        (None, 0),
    ]
    labels = spark.createDataFrame(
        [*label_rows, (103, None), (103, 7), (0, 0)], LABELS_SCHEMA
    )
    texts, sampled_labels = collect_labelled_sample(
        documents(rows + edge_case_rows), labels, 20, 1000
    )
    assert np.bincount(sampled_labels).tolist() == [3, 10]
    assert [int(text[-3:]) >= 3 for text in texts.tolist()] == sampled_labels.tolist()
    assert np.bincount(
        collect_labelled_sample(documents(rows), labels, 20, 80)[1]
    ).tolist() == [3, 5]


@pytest.mark.parametrize("marks", [[], [(1, 1)]])
def test_models_reject_nothing_when_a_class_is_missing(spark, documents, marks):
    docs = documents([(1, "Some text.")])
    labels = spark.createDataFrame(marks, LABELS_SCHEMA)
    assert values(docs, quality.train_quality_model(docs, labels).score("text")) == [1]
    assert (
        values(docs, toxicity.train_toxicity_model(docs, labels).score("text"))[0]
        < 1e-9
    )
