"""A bag-of-subwords toxicity classifier based on fastText (Joulin et al., 2017).

Each word is represented by its character n-grams, including word boundary markers. N-grams are
hashed to embeddings, which are averaged over the text's words and fed to a linear softmax layer.
The embeddings and the softmax layer are trained jointly. An unseen misspelling shares most of its
n-grams with the original word, so it gets a similar embedding.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from headroom.llm.texts import (
    map_texts,
    to_numpy,
    counts_to_offsets,
    batch_texts,
    get_bytes_and_offsets,
)
from headroom.llm.training import Adam, collect_labelled_sample

# Limits on the training sample: number of labelled documents and total bytes of text.
MAX_DOCUMENTS = 10_000
MAX_BYTES = 24 << 20
# Minimum score for a document to be classified as toxic.
THRESHOLD = 0.5

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 22
DIMENSIONS = 16
# Maximum number of n-grams with a nonzero embedding. Unless the sample is tiny, each must occur in
# at least MIN_TEXTS texts, and its weight must differ by MIN_CONTRAST standard errors across labels.
MAX_VECTORS = 20_000
MIN_TEXTS = 6
MIN_CONTRAST = 3.5
# Pseudo-count added to each text's word count, so a single word cannot dominate a very short text.
PRIOR_WORDS = 50
STEPS = 200
LEARNING_RATE = 0.1
# L2 regularization strength, relative to the loss summed over the sample.
RIDGE = 0.01

_TRAINING_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class Bags:
    """A sparse bag-of-subwords representation of a batch of texts.

    ``text``, ``word`` and ``share`` have one entry per distinct word in each text, where ``share``
    is the word's weight in the text's average. ``gram_word`` and ``gram_bucket`` have one entry per
    n-gram of each word.
    """

    text: np.ndarray
    word: np.ndarray
    share: np.ndarray
    gram_word: np.ndarray
    gram_bucket: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        tokens = pc.utf8_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        normalized = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, string.punctuation))
        keys = to_numpy(tokens.value_parent_indices()) << 32 | to_numpy(encoded.indices)
        keys, counts = np.unique(keys, return_counts=True)
        # Use sublinear term frequency so that one heavily repeated word cannot dominate the score.
        text_ids, tf = keys >> 32, 1 + np.log(counts)
        weights = tf / (np.bincount(text_ids, tf) + PRIOR_WORDS)[text_ids]
        ngrams = _hash_char_ngrams(
            pc.binary_join_element_wise("<", normalized, ">", "")
        )
        return cls(text_ids, keys & 0xFFFFFFFF, weights, *ngrams)

    def average(self, ngram_values: np.ndarray) -> np.ndarray:
        """Return each text's weighted average of ``ngram_values``, aligned with ``gram_bucket``."""
        word_values = np.bincount(self.gram_word, ngram_values, self.word.max() + 1)
        return np.bincount(self.text, word_values[self.word] * self.share)

    def shares(
        self, bucket_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (text, bucket, weight) entries for the buckets set in ``bucket_mask``."""
        selected = np.flatnonzero(bucket_mask[self.gram_bucket])
        selected = selected[np.argsort(self.gram_word[selected], kind="stable")]
        counts = np.bincount(self.gram_word[selected], minlength=self.word.max() + 1)
        ngrams = pa.ListArray.from_arrays(
            counts_to_offsets(counts), self.gram_bucket[selected]
        )
        text_ids, weights = (
            np.repeat(arr, counts[self.word]) for arr in (self.text, self.share)
        )
        keys = text_ids << 32 | to_numpy(ngrams.take(self.word).values)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return (
            unique_keys >> 32,
            unique_keys & 0xFFFFFFFF,
            np.bincount(inverse, weights),
        )


def _hash_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every character n-gram in ``words``."""
    chars = np.frombuffer(
        str(get_bytes_and_offsets(words)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    word_ids = np.repeat(
        np.arange(len(words), dtype=np.int32), to_numpy(pc.utf8_length(words))
    )
    hashes = np.zeros(len(chars) + 1, np.uint64)
    ngram_word_ids = []
    buckets = []
    for size in range(1, NGRAM_SIZES.stop):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 29 ^ chars[size - 1 :]
        ) * 0x9E3779B97F4A7C15
        if size in NGRAM_SIZES:
            within_word = word_ids[: len(hashes)] == word_ids[size - 1 :]
            ngram_word_ids.append(word_ids[size - 1 :][within_word])
            buckets.append((hashes[within_word] >> (64 - BUCKET_BITS)).astype(np.int32))
    return np.concatenate(ngram_word_ids), np.concatenate(buckets)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Embedding ``vectors`` for selected hash ``buckets``, and a clean/toxic softmax layer."""

    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty uses only the bias."""
        return map_texts(text, self.probabilities, "double")

    def probabilities(self, texts: pa.Array) -> pa.Array:
        # The output layer is linear, so embeddings can be projected to log-odds before averaging.
        log_odds = np.zeros(1 << BUCKET_BITS, np.float32)
        log_odds[self.buckets] = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        bags = Bags.of(texts)
        margin = bags.average(log_odds[bags.gram_bucket])
        return pa.array(_softmax(self.bias + margin[:, None] * [0, 1])[:, 1])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> ToxicityModel:
    """Train a model on a bounded sample of labelled texts (``label`` 1 is toxic, 0 is clean).

    See ``collect_labelled_sample`` for which rows are eligible. If the sample does not contain both
    classes, the model classifies every text as clean.
    """
    return fit(*collect_labelled_sample(docs, labels, max_documents, max_bytes))


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Jointly train the embeddings and the softmax layer by minimizing cross-entropy with Adam."""
    output = np.random.default_rng(0).normal(size=(DIMENSIONS, 2))
    if len(set(labels)) < 2:
        return ToxicityModel(
            np.zeros(0, int), np.zeros((0, DIMENSIONS)), output, np.array([50, 0])
        )
    buckets = _select_informative_buckets(texts, labels)
    text_ids, ngram_ids, weights = _bag_of_ngrams_matrix(texts, buckets)
    vectors = np.zeros((len(buckets), DIMENSIONS))
    bias = np.zeros(2)
    optimizer = Adam([vectors, output, bias], LEARNING_RATE)
    for _ in range(STEPS):
        logits = (
            _sparse_product(text_ids, ngram_ids, weights, vectors @ output, len(texts))
            + bias
        )
        errors = _softmax(logits) - np.eye(2)[labels]
        ngram_errors = _sparse_product(
            ngram_ids, text_ids, weights, errors, len(buckets)
        )
        optimizer.step(
            ngram_errors @ output.T + RIDGE * vectors,
            vectors.T @ ngram_errors + RIDGE * output,
            errors.sum(axis=0),
        )
    return ToxicityModel(buckets, vectors, output, bias)


def _select_informative_buckets(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Select the hash buckets whose weight in a text correlates with its label.

    Without this feature selection, the model would overfit to rare words in the sample.
    """
    all_buckets = np.ones(1 << BUCKET_BITS, bool)
    sums = np.zeros((4, 1 << BUCKET_BITS), np.float32)
    for label in (0, 1):
        for batch in batch_texts(texts.filter(labels == label), _TRAINING_BATCH_BYTES):
            _, bucket_ids, weights = Bags.of(batch).shares(all_buckets)
            terms = weights > 0, weights, weights**2, weights * (label - labels.mean())
            for total, term in zip(sums, terms):
                np.add.at(total, bucket_ids, term.astype(np.float32))
    frequent = np.flatnonzero(sums[0] >= min(MIN_TEXTS, np.bincount(labels).min() / 2))
    _, total, sum_squares, covariance = sums[:, frequent]
    variance = np.maximum(sum_squares - total**2 / len(labels), 1e-12)
    z_scores = np.abs(covariance) / np.sqrt(variance * labels.var())
    top = np.argsort(-z_scores, kind="stable")[:MAX_VECTORS]
    return np.sort(
        frequent[top[z_scores[top] >= min(MIN_CONTRAST, z_scores.max(initial=0) / 2)]]
    )


def _bag_of_ngrams_matrix(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build the embedding averaging matrix in COO format: text, index into ``buckets``, weight."""
    bucket_mask = np.zeros(1 << BUCKET_BITS, bool)
    parts = []
    offset = 0
    bucket_mask[buckets] = True
    for batch in batch_texts(texts, _TRAINING_BATCH_BYTES):
        text_ids, bucket_ids, weights = Bags.of(batch).shares(bucket_mask)
        parts.append((offset + text_ids, buckets.searchsorted(bucket_ids), weights))
        offset += len(batch)
    return tuple(map(np.concatenate, zip(*parts)))


def _sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    return np.stack(
        [np.bincount(rows, values * vec[columns], num_rows) for vec in dense.T], axis=1
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
