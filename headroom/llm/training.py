"""Shared training utilities for the classifiers: bounded sampling and the Adam optimizer."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from headroom.llm.texts import text_or_empty
from headroom.operators.keyed import aggregate


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect a stratified sample of full texts and their 0/1 ``label``, joined on ``doc_id``.

    Each class gets up to half of ``max_documents`` and half of ``max_bytes``, so the minority class
    stays represented. Sampling by text hash is deterministic and deduplicates the texts. Null IDs,
    other label values, empty texts and texts with conflicting labels are excluded. Sampling
    shuffles hashes rather than texts; a second scan fetches the selected texts.
    """
    text = text_or_empty("text")
    texts = docs.select("doc_id", text.alias("text"), xxhash64(text).alias("draw"))
    sizes = texts.selectExpr("doc_id", "draw", "octet_length(text) AS size")
    valid_labels = labels.selectExpr("doc_id", "try_cast(label AS double) label").where(
        "label IN (0, 1)"
    )
    labelled = sizes.join(valid_labels.distinct().hint("rebalance"), "doc_id")
    deduplicated = aggregate(
        labelled, ["draw"], "max(size) AS size", "avg(label) AS label"
    )
    eligible = deduplicated.where(
        f"label IN (0, 1) AND size BETWEEN 1 AND {max_bytes // 2}"
    )
    strata = [
        eligible.where(f"label = {n}").orderBy("draw").limit(max_documents // 2)
        for n in (0, 1)
    ]
    selected_pdf = strata[0].union(strata[1]).toArrow().to_pandas().sort_values("draw")
    selected_pdf = selected_pdf[
        selected_pdf.groupby("label")["size"].cumsum() <= max_bytes // 2
    ]
    selected_df = docs.sparkSession.createDataFrame(
        pa.table(selected_pdf.to_dict("series"))
    )
    sample_df = texts.join(broadcast(selected_df), "draw").dropDuplicates(["draw"])
    sample = sample_df.select("draw", "text", "label").toArrow().sort_by("draw")
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.int64)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, *gradients: np.ndarray) -> None:
        self._steps += 1
        step_size = self._rate * np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for param, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
