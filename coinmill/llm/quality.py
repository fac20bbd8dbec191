"""A text quality classifier trained by positive-unlabelled (PU) learning on trusted documents.

The unlabelled data is a mixture of positive (high-quality) and negative (low-quality) text. The
positive fraction, or class prior, comes from best-bin estimation (Garg et al., 2021). Given the
prior, the negative-class risk is derived from the unlabelled and positive risks, and is clamped at
zero during minimisation
(Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017).
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinmill.llm.arrays import (
    from_binary,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    slice_text_batches,
)
from coinmill.llm.corpus import sample_labels, select_texts
from coinmill.llm.descent import minimise_with_adam, sigmoid
from coinmill.llm.words import Words

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
}
SIGNALS = (
    *_BYTE_CLASSES,
    "stutters",
    "repeated_words",
    "repeated_trigrams",
    "overlong_words",
    "brevity",
)
_L2_PENALTY = 1e-4
_N_SPLITS = 7
# Probability of overestimating a bin's purity, which would underestimate the prior.
_RISK = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A linear model over `SIGNALS`, with the class prior used to fit it."""

    weights: Sequence[float]
    bias: float
    prior: float

    def score(self, signals: DataFrame) -> DataFrame:
        """Compute a quality ``score`` from 0 to 1 for each row of `compute_text_signals` output."""
        margin = sum(
            F.col(name) * weight for name, weight in zip(SIGNALS, self.weights)
        )
        return signals.select(
            "doc_id", (1 / (1 + F.exp(-margin - self.bias))).alias("score")
        )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Compute the `SIGNALS` features over the full text of each document.

    Each signal is the square root of a ratio, so it is comparable across languages and lengths.
    Null text is treated as empty: ``brevity`` is 1 and all other signals are 0. Duplicate rows and
    rows with a null id are included. Other columns are ignored, and empty input returns no rows.
    """

    def compute_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            signals = [
                np.sqrt(ratio).astype(np.float32)
                for ratio in _compute_signal_ratios(batch["text"])
            ]
            yield pa.record_batch([batch["doc_id"], *signals], ["doc_id", *SIGNALS])

    schema = ", ".join(["doc_id long", *(f"{name} float" for name in SIGNALS)])
    return select_texts(docs).mapInArrow(compute_signals, schema)


def train_quality_model(
    signals: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_trusted: int = 50_000,
    group_rows: int = 50_000,
) -> QualityModel:
    """Train a model with all ``signals`` rows as unlabelled data and ``trusted`` ids as positives.

    ``signals`` is the output of `compute_text_signals`. It is read several times, so persist it.

    At most ``max_trusted`` ids are sampled, deterministically. Unlabelled rows are hash-partitioned
    into groups of about ``group_rows``; one model is fitted per group, and the models are averaged.
    Trusted ids are deduplicated, and null or unmatched ids are ignored. With no trusted documents,
    the model scores every text 0.5.
    """
    trusted_ids = F.broadcast(
        sample_labels(trusted.select("doc_id").distinct(), max_trusted)
    )
    trusted_signals = sample_labels(
        signals.join(trusted_ids, "doc_id", "left_semi"), max_trusted
    )
    positives = _to_feature_matrix(trusted_signals.toArrow())
    if not len(positives):
        return QualityModel(
            [0.0] * len(SIGNALS), bias=0.0, prior=0.5 if prior is None else prior
        )
    broadcast_positives = signals.sparkSession.sparkContext.broadcast(positives)

    def fit_group(group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by([(name, "ascending") for name in SIGNALS])
        params = _fit_group(
            broadcast_positives.value, _to_feature_matrix(sorted_group), prior
        )
        return pa.table([[value] for value in params], [*SIGNALS, "bias", "prior"])

    n_groups = math.ceil(signals.count() / group_rows)
    grouped = signals.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", *SIGNALS), n_groups)
    )
    schema = ", ".join(f"{name} double" for name in (*SIGNALS, "bias", "prior"))
    models = grouped.groupBy("group").applyInArrow(fit_group, schema)
    *weights, bias, mean_prior = models.groupBy().avg().first()
    return QualityModel(weights, bias, mean_prior)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data by best-bin estimation.

    The top-scoring bin contains almost no negatives, so the ratio of the unlabelled and positive
    fractions that fall in it approximates the prior. Each split trains on half of the rows and
    ranks the held-out half; the result is the median over several splits.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 0.5
    rng, estimates = np.random.default_rng(0), []
    for _ in range(_N_SPLITS):
        halves = (
            np.array_split(rng.permutation(rows), 2) for rows in (positives, unlabelled)
        )
        training, held_out = zip(*halves)
        weights = _fit_discriminator(*training)
        estimates.append(
            _best_bin_estimate(*(np.sort(rows @ weights) for rows in held_out))
        )
    return min(np.median(estimates), 1.0)


def _fit_discriminator(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    def gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_grad = unlabelled.T @ sigmoid(unlabelled @ weights) / len(unlabelled)
        return (
            unlabelled_grad
            - positives.T @ sigmoid(-positives @ weights) / len(positives)
            + _L2_PENALTY * weights
        )

    return minimise_with_adam(gradient, np.zeros(positives.shape[1]), steps=100)


def _best_bin_estimate(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Return the unlabelled-to-positive tail ratio at the threshold minimising its upper bound.

    Both inputs are margins, sorted in ascending order.
    """
    pos_tail, unlabelled_tail = (
        1 - np.searchsorted(rows, positives) / len(rows)
        for rows in (positives, unlabelled)
    )
    error_bound = sum(
        math.sqrt(math.log(4 / _RISK) / (2 * len(rows)))
        for rows in (positives, unlabelled)
    )
    best_bin = ((unlabelled_tail + error_bound) / pos_tail).argmin()
    return unlabelled_tail[best_bin] / pos_tail[best_bin]


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights that minimise the non-negative PU risk under the sigmoid loss."""

    def mean_score_and_grad(
        rows: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = sigmoid(rows @ weights)
        return scores.mean(), rows.T @ (scores * (1 - scores)) / len(rows)

    def gradient(weights: np.ndarray) -> np.ndarray:
        pos_mean, pos_grad = mean_score_and_grad(positives, weights)
        unlabelled_mean, unlabelled_grad = mean_score_and_grad(unlabelled, weights)
        neg_risk = unlabelled_mean - prior * pos_mean
        neg_grad = unlabelled_grad - prior * pos_grad
        return -prior * pos_grad + (neg_risk > 0) * neg_grad + _L2_PENALTY * weights

    return minimise_with_adam(gradient, np.zeros(positives.shape[1]))


def _fit_group(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float | None
) -> list[float]:
    """Fit one group on standardised signals and return its raw-scale weights, bias and prior."""
    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 0.05
    positives, unlabelled = (
        np.column_stack([(rows - mean) / scale, np.ones(len(rows))])
        for rows in (positives, unlabelled)
    )
    prior = estimate_prior(positives, unlabelled) if prior is None else prior
    coefficients = minimise_risk(positives, unlabelled, prior)
    weights = coefficients[:-1] / scale
    return [*weights, coefficients[-1] - weights @ mean, float(prior)]


def _to_feature_matrix(signals: pa.Table) -> np.ndarray:
    return np.column_stack([signals[name].to_numpy() for name in SIGNALS]).astype(
        np.float64
    )


def _compute_signal_ratios(texts: pa.Array) -> Iterator[np.ndarray]:
    data, byte_offsets = from_binary(texts, np.uint8)
    for chars in _BYTE_CLASSES.values():
        in_class = np.isin(np.arange(256), list(chars.encode()))
        yield _flagged_ratio(in_class[data], byte_offsets)
    words = Words(texts)
    repeats_previous = words.hashes == np.roll(words.hashes, 1)
    repeats_previous[words.offsets[:-1][words.counts > 0]] = False
    yield _flagged_ratio(repeats_previous, words.offsets)
    yield _repetition_ratio(words.hashes, words.offsets)
    yield _repetition_ratio(*words.shingles(3))
    yield _flagged_ratio(words.lengths > 30, words.offsets)
    yield 1 / (1 + words.counts)


def _flagged_ratio(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return row_sums(flags, offsets) / np.maximum(np.diff(offsets), 1)


def _repetition_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sorted_hashes = np.concatenate(
        [np.sort(row) for row in np.split(hashes, offsets[1:-1])]
    )
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[run_offsets(sorted_hashes, offsets_to_row_indices(offsets))[:-1]] = (
        False
    )
    return _flagged_ratio(is_duplicate, offsets)
