"""A document quality classifier based on line-level predictions.

A linear-chain conditional random field (CRF) labels each line good or bad, using the features of
the line and its two neighbours. A document's score is the length-weighted mean of its lines'
marginal probabilities of being good.

Only document-level labels are available, so the CRF is trained through that mean, which lets it
predict good lines within a bad document. The gradient of a loss on the marginals needs just one
extra forward-backward pass with slightly perturbed unary scores (Domke, NIPS 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from headroom.llm.chain_crf import compute_marginals
from headroom.llm.line_features import (
    LineFeatures,
    normalize_words,
    extract_line_features,
    with_context_features,
)
from headroom.llm.texts import map_texts, counts_to_offsets, batch_texts
from headroom.llm.training import Adam, collect_labelled_sample

# Limits on the training sample: number of labelled documents and total text size in bytes.
MAX_DOCUMENTS = 6_000
MAX_BYTES = 16 << 20
# Minimum score for a document to be classified as good.
THRESHOLD = 0.7

COMMON_WORDS = 300
STEPS = 150
LEARNING_RATE = 0.15
# L2 regularization strength, relative to the loss summed over the sample.
RIDGE = 0.05
# Assumed fraction of incorrect labels, so a few mislabelled examples do not distort the model.
LABEL_NOISE = 0.02

_LINE_BATCH_SIZE = 1 << 16
_FINITE_DIFFERENCE_STEP = 2e-6


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained CRF: common words, feature weights and the coupling between adjacent labels."""

    common_words: pa.Array
    weights: np.ndarray
    coupling: float

    def score(self, text: Column | str) -> Column:
        """Score the quality of the full text from 0 to 1. Null, empty or blank text scores 0."""

        def score_documents(texts: pa.Array) -> pa.Array:
            lines = extract_line_features(texts, self.common_words)
            scores = _sum_per_text(
                self._good(lines) * _line_length_weights(lines), lines
            )
            return pa.array(np.minimum(scores, 1.0))

        return map_texts(text, score_documents, "double")

    def line_scores(self, text: Column | str) -> Column:
        """Return each line's probability of being good. Null text is treated as one blank line."""

        def score_lines(texts: pa.Array) -> pa.Array:
            lines = extract_line_features(texts, self.common_words)
            return pa.ListArray.from_arrays(
                counts_to_offsets(lines.counts), self._good(lines)
            )

        return map_texts(text, score_lines, "array<double>")

    def _good(self, lines: LineFeatures) -> np.ndarray:
        unary_scores = [
            with_context_features(lines, slice(start, start + _LINE_BATCH_SIZE))
            @ self.weights
            for start in range(0, len(lines.lengths), _LINE_BATCH_SIZE)
        ]
        return compute_marginals(
            np.concatenate(unary_scores), self.coupling, lines.counts
        )[0]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> QualityModel:
    """Train a model on a bounded sample of documents with a ``label`` (1 = good, 0 = bad).

    See ``collect_labelled_sample`` for which rows are used. If the sample does not contain both
    classes, the model predicts every line as good.
    """
    return fit(*collect_labelled_sample(docs, labels, max_documents, max_bytes))


def fit(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Fit the model by minimizing the cross-entropy between document scores and labels."""
    common_words = _most_common_words(texts.filter(labels == 1))
    if len(set(labels)) < 2:
        weights = np.zeros(
            with_context_features(
                extract_line_features(pa.array([""]), common_words)
            ).shape[1]
        )
        weights[0] = 50.0
        return QualityModel(common_words, weights, 0.0)
    batch_features = [
        vars(extract_line_features(batch, common_words)).values()
        for batch in batch_texts(texts)
    ]
    lines = LineFeatures(*map(np.concatenate, zip(*batch_features)))
    features = with_context_features(lines)
    line_weights = _line_length_weights(lines)
    weights = np.zeros(features.shape[1])
    coupling = np.ones(1)
    optimizer = Adam([weights, coupling], LEARNING_RATE)
    for _ in range(STEPS):
        unary_scores = (features @ weights.astype(np.float32)).astype(float)
        marginals, agreement = compute_marginals(
            unary_scores, coupling[0], lines.counts
        )
        doc_probs = LABEL_NOISE + (1 - 2 * LABEL_NOISE) * _sum_per_text(
            marginals * line_weights, lines
        )
        loss_grad = (
            np.repeat(
                (doc_probs - labels) / (doc_probs * (1 - doc_probs)), lines.counts
            )
            * line_weights
        )
        perturbed_marginals, perturbed_agreement = compute_marginals(
            unary_scores + _FINITE_DIFFERENCE_STEP * loss_grad,
            coupling[0],
            lines.counts,
        )
        optimizer.step(
            ((perturbed_marginals - marginals) / _FINITE_DIFFERENCE_STEP).astype(
                np.float32
            )
            @ features
            + RIDGE * weights,
            (perturbed_agreement - agreement).sum() / _FINITE_DIFFERENCE_STEP
            + RIDGE * coupling,
        )
    return QualityModel(common_words, weights, float(coupling[0]))


def _most_common_words(texts: pa.Array) -> pa.Array:
    """Return the words with the highest document frequency."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = pa.table(
        {
            "word": normalize_words(word_lists.flatten()),
            "text": word_lists.value_parent_indices(),
        }
    )
    doc_freqs = words.group_by("word", use_threads=False).aggregate(
        [("text", "count_distinct")]
    )
    ranked = doc_freqs.sort_by(
        [("text_count_distinct", "descending"), ("word", "ascending")]
    )
    return pa.array(ranked["word"][:COMMON_WORDS].to_pylist(), pa.string())


def _line_length_weights(lines: LineFeatures) -> np.ndarray:
    return lines.lengths / np.repeat(
        np.maximum(_sum_per_text(lines.lengths, lines), 1), lines.counts
    )


def _sum_per_text(values: np.ndarray, lines: LineFeatures) -> np.ndarray:
    return np.add.reduceat(values, counts_to_offsets(lines.counts)[:-1])
