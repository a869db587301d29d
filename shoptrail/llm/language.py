"""Language identification with a small byte-level convolutional network.

Filters of several widths are convolved over a fixed-length window and max-pooled, and a softmax
layer converts the pooled features to language probabilities. Each text is split into windows,
and their probabilities are averaged, weighted by window length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    counts_to_offsets,
    positions_within_groups,
    to_byte_buffer,
    configure_arrow_batch_size,
)
from shoptrail.llm.frames import draw, with_struct_fields
from shoptrail.operators.joins import lookup_join

UNDETERMINED = "und"

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4)

# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_EXCERPT_CHARACTERS = 512
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteCNN:
    """A trained network. ``filters`` has one array ``[offset, byte, filter]`` per width."""

    languages: Sequence[str]
    filters: Sequence[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def classify(self, texts: pa.Array) -> np.ndarray:
        """Return language probabilities for each full text, or zeros if it is empty or null."""
        data, offsets = to_byte_buffer(texts)
        lengths = np.diff(offsets)
        window_counts = -(-lengths // WINDOW_BYTES)
        starts = (
            np.repeat(offsets[:-1], window_counts)
            + positions_within_groups(window_counts) * WINDOW_BYTES
        )
        sizes = np.minimum(np.repeat(offsets[1:], window_counts) - starts, WINDOW_BYTES)
        pooled = np.empty((len(starts), len(self.output)), np.float32)
        for batch_start in range(0, len(starts), _BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            windows = _windows(data, starts[batch], sizes[batch])
            pooled[batch] = np.hstack(
                [_convolve(kernel, windows).max(0) for kernel in self.filters]
            )
        weighted_probs = self._softmax(np.maximum(pooled, 0)) * sizes[:, None]
        probs = np.zeros((len(texts), len(self.languages)))
        is_nonempty = window_counts > 0
        totals = np.add.reduceat(
            weighted_probs, counts_to_offsets(window_counts)[:-1][is_nonempty]
        )
        probs[is_nonempty] = totals / totals.sum(1, keepdims=True)
        return probs

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameter arrays."""
        return [*self.filters, self.output, self.bias]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each of ``parameters``."""
        feature_maps = [_convolve(kernel, windows) for kernel in self.filters]
        hidden = np.maximum(
            np.hstack([feature_map.max(0) for feature_map in feature_maps]), 0
        )
        logit_grads = (
            self._softmax(hidden) - np.eye(len(self.languages))[labels]
        ) / len(labels)
        pooled_grads = np.hsplit(
            logit_grads @ self.output.T * (hidden > 0), len(self.filters)
        )
        kernel_grads = [np.zeros_like(kernel) for kernel in self.filters]
        for kernel_grad, feature_map, pooled_grad in zip(
            kernel_grads, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(0)
            window_idx, filter_idx = np.indices(max_positions.shape)
            for offset, offset_grad in enumerate(kernel_grad):
                np.add.at(
                    offset_grad,
                    (windows[max_positions + offset, window_idx], filter_idx),
                    pooled_grad,
                )
        return [*kernel_grads, hidden.T @ logit_grads, logit_grads.sum(0)]

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits / exp_logits.sum(1, keepdims=True)


def _windows(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Extract padded byte windows as an array indexed by ``[position, window]``."""
    positions = np.arange(WINDOW_BYTES)[:, None]
    content = data.take(starts + positions, mode="clip")
    return np.where(positions < sizes, content, _PADDING).astype(np.intp)


def _convolve(kernel: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Convolve one-hot bytes as a sum of table lookups, giving ``[position, window, filter]``."""
    n_positions = len(windows) - len(kernel) + 1
    feature_map = kernel[0].take(windows[:n_positions], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            windows[offset : offset + n_positions], axis=0
        )
    return feature_map


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_excerpts(labelled_df: DataFrame, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` distinct text excerpts, roughly balanced across languages."""
    texts = labelled_df.where(F.col("lang").isNotNull()).select("lang", "text")
    lang_counts = texts.groupBy("lang").count()
    rows_per_lang = max_rows / max(lang_counts.count(), 1)
    max_offset = F.greatest(F.length("text") - _EXCERPT_CHARACTERS, F.lit(0))
    start = (draw("lang", "text") * max_offset).cast("int") + 1
    sample_rank = draw("text") * F.col("count")
    return (
        lookup_join(texts, lang_counts, "lang")
        .where((sample_rank < rows_per_lang) & _has_letter())
        .select(
            sample_rank.alias("turn"),
            "lang",
            F.substring("text", start, F.lit(_EXCERPT_CHARACTERS)).alias("excerpt"),
        )
        .distinct()
        .orderBy("turn", "lang", "excerpt")
        .limit(max_rows)
        .toArrow()
    )


def train_network(
    labelled_df: DataFrame,
    max_rows: int = 8_000,
    filters: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> ByteCNN | None:
    """Train a network on ``text`` and ``lang`` with Adam. Return ``None`` if the sample is empty.

    Training uses one excerpt from each of at most ``max_rows`` texts, which bounds the data
    collected to the driver. Rows with a null ``lang`` or no letters are ignored. ``filters`` is
    the number of filters per width; increase it and ``steps`` when there are many languages.
    """
    sample = _sample_excerpts(labelled_df, max_rows)
    if not sample.num_rows:
        return None
    data, offsets = to_byte_buffer(sample["excerpt"].combine_chunks())
    languages, labels = np.unique(np.asarray(sample["lang"]), return_inverse=True)
    lengths = np.diff(offsets)
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    kernels = [init_weights(width, 256, filters) for width in FILTER_WIDTHS]
    output_weights = init_weights(filters * len(kernels), len(languages))
    network = ByteCNN(
        languages.tolist(), kernels, output_weights, init_weights(len(languages))
    )
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters()
    ]
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_WINDOWS)
        # Truncate about a quarter of the windows to mimic the partial window at the end of a text.
        max_sizes = rng.integers(4, 4 * WINDOW_BYTES, _BATCH_WINDOWS).clip(
            max=WINDOW_BYTES
        )
        sizes = np.minimum(lengths[batch_idx], max_sizes)
        starts = offsets[batch_idx] + rng.integers(lengths[batch_idx] - sizes + 1)
        grads = network.gradients(_windows(data, starts, sizes), labels[batch_idx])
        lr = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            network.parameters(), grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def identify_languages(docs: DataFrame, network: ByteCNN | None) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` only.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if ``network``
    is ``None``. Ties are broken alphabetically. Duplicate rows are preserved, and existing
    ``lang_pred`` and ``score`` columns are replaced. No shuffle is required.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if network is None:
        return with_struct_fields(docs, undetermined)
    configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probs = network.classify(texts)
        predictions = pa.array(network.languages, pa.string()).take(probs.argmax(1))
        return pa.StructArray.from_arrays(
            [predictions, probs.max(1)], ["lang_pred", "score"]
        )

    return with_struct_fields(
        docs, F.when(_has_letter(), predict("text")).otherwise(undetermined)
    )
