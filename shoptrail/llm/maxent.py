"""A hashed maximum-entropy language model with a class-factored softmax (Mikolov et al., 2011).

Tokens are partitioned into 256 *cells*: the most frequent tokens get a dedicated cell, and the rest
are hashed into shared cells by prefix. Each class groups sixteen cells, and

    P(token | history) = P(class | history) * P(cell | class, history) * P(token | cell, history).

The last factor is a hierarchical softmax over a Huffman tree with a leaf for each of the cell's
frequent tokens and for each *shard* of its remaining tokens. Each shard has its own subtree, with
one leaf per token and one for unknown tokens. Every decision is a softmax over the branches'
smoothed counts and weights looked up by hashed n-gram and skip-gram features of the history.
This module implements the numerics on token batches; ``lm_scoring`` applies them to a corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from shoptrail.llm.batches import counts_to_offsets, positions_within_groups
from shoptrail.llm.words import HASH_STRIDE, mix64, hash_words

BRANCHING_FACTOR = 16
NUM_CELLS = BRANCHING_FACTOR**2
NUM_SHARED_CELLS = 160

# The context tokens used by each feature, as offsets back from the current token.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))

_CONTEXT_OFFSETS = {offset for template in FEATURE_TEMPLATES for offset in template}
_END_OF_TEXT = 1
_BATCH_TOKENS = 4_096
_SCATTER_CHUNK_ROWS = 2_048
_LEARNING_RATE = 6.0
# Pseudo-count added to each feature's occurrence count, to damp updates for rare features.
_INERTIA = 60
# Weight of the counts from a task's earlier batches; decays the learning rate of frequent features.
_MEMORY = 0.25


class TokenBatch(NamedTuple):
    """Flattened token fingerprints, each token's shared cell, and the token count per text."""

    fingerprints: np.ndarray
    shared_cells: np.ndarray
    counts: np.ndarray


def tokenize_texts(texts: pa.Array) -> TokenBatch:
    """Split each text into word tokens and append an end-of-text token."""
    words = hash_words(texts)
    end_offsets = np.cumsum(words.counts)
    cells = (mix64(words.initials) % NUM_SHARED_CELLS).view(np.int64)
    fingerprints = np.insert(
        words.fingerprints.view(np.int64), end_offsets, _END_OF_TEXT
    )
    return TokenBatch(fingerprints, np.insert(cells, end_offsets, 0), words.counts + 1)


@dataclass(frozen=True)
class ClassTree:
    """A tree of classes. ``odds`` holds the smoothed count of each ``[class, branch]``.

    ``leaf_seats`` and ``class_seats`` hold each node's *slot*: its flat index into ``odds``, or -1
    for the root.
    """

    leaf_seats: np.ndarray
    class_seats: np.ndarray
    odds: np.ndarray


@dataclass(frozen=True)
class Lexicon(ClassTree):
    """The ``counts`` of the frequent tokens, in descending order, and their class tree.

    The leaves are those tokens followed by the shards. ``cell_shards`` holds the number of shards
    in each shared cell.
    """

    counts: pd.Series
    cell_shards: np.ndarray

    def leaves_of(self, tokens: TokenBatch) -> np.ndarray:
        """Return each token's leaf: its index in ``counts``, or its shard's leaf if absent."""
        leaves = self.counts.index.get_indexer(tokens.fingerprints)
        missing = np.flatnonzero(leaves < 0)
        cells = tokens.shared_cells[missing]
        shard_idx = tokens.fingerprints[missing] % self.cell_shards[cells]
        leaves[missing] = (
            len(self.counts) + counts_to_offsets(self.cell_shards)[cells] + shard_idx
        )
        return leaves


def _build_huffman_tree(
    nodes: np.ndarray,
    node_counts: np.ndarray,
    slots: np.ndarray,
    num_leaves: int,
    num_classes: int,
) -> tuple[int, int]:
    """Build a Huffman tree over ``nodes`` in place. Return its root and the new class count."""
    while len(nodes) > 1:
        nodes = nodes[node_counts[nodes].argsort(kind="stable")]
        # Only the lowest-count class may have unused branches.
        width = (len(nodes) - 2) % (BRANCHING_FACTOR - 1) + 2
        num_eligible = node_counts[nodes].searchsorted(
            node_counts[nodes[:width]].sum(), "right"
        )
        parents = num_classes + np.arange(
            num_eligible // width if width == BRANCHING_FACTOR else 1
        )
        children = nodes[: len(parents) * width].reshape(-1, width)
        slots[children] = parents[:, None] * BRANCHING_FACTOR + np.arange(width)
        node_counts[num_leaves + parents] = node_counts[children].sum(1)
        nodes = np.concatenate([nodes[children.size :], num_leaves + parents])
        num_classes += len(parents)
    return nodes[0], num_classes


def _allocate_nodes(leaf_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Allocate the count and slot arrays for all nodes: leaves first, then classes."""
    max_classes = (
        1 + BRANCHING_FACTOR + NUM_CELLS + len(leaf_counts) // (BRANCHING_FACTOR - 1)
    )
    node_counts = np.concatenate([leaf_counts, np.zeros(max_classes)])
    return node_counts, np.full(len(node_counts), -1, np.int32)


def _build_tree_arrays(
    node_counts: np.ndarray, slots: np.ndarray, num_leaves: int, num_classes: int
) -> tuple:
    odds = np.zeros((num_classes, BRANCHING_FACTOR), np.float32)
    odds.ravel()[slots[slots >= 0]] = node_counts[slots >= 0]
    return slots[:num_leaves], slots[num_leaves : num_leaves + num_classes], odds


def build_lexicon(
    counts: pd.Series,
    shared_cells: np.ndarray,
    cell_shards: np.ndarray | int = 1,
    shard_totals: np.ndarray | int = 0,
) -> Lexicon:
    """Build a lexicon from token ``counts``, in descending order, and the tokens' shared cells.

    ``shard_totals`` holds the total smoothed count of the known tokens in each shard.
    """
    cell_shards = np.full(NUM_SHARED_CELLS, cell_shards)
    shard_cells = np.repeat(np.arange(NUM_SHARED_CELLS), cell_shards)
    cells = np.concatenate([shared_cells, shard_cells]).astype(np.int16)
    top_tokens = np.arange(min(len(counts), NUM_CELLS - NUM_SHARED_CELLS))
    cells[top_tokens] = NUM_SHARED_CELLS + top_tokens
    node_counts, slots = _allocate_nodes(
        np.append(counts, np.full(len(shard_cells), shard_totals)) + 1
    )
    # Classes are numbered in order: the root, its children, then the classes within each cell.
    num_leaves = len(cells)
    num_classes = 1 + BRANCHING_FACTOR
    for cell in np.unique(cells):
        cell_root, num_classes = _build_huffman_tree(
            np.flatnonzero(cells == cell), node_counts, slots, num_leaves, num_classes
        )
        branch, top_class = divmod(int(cell), BRANCHING_FACTOR)
        slots[cell_root] = (1 + top_class) * BRANCHING_FACTOR + branch
        slots[num_leaves + 1 + top_class] = top_class
        node_counts[num_leaves + 1 + top_class] += node_counts[cell_root]
    return Lexicon(
        *_build_tree_arrays(node_counts, slots, num_leaves, num_classes),
        counts,
        cell_shards,
    )


def build_shard_tree(counts: np.ndarray) -> ClassTree:
    """Build a tree over a shard's known tokens (at least one), followed by its unknown token."""
    node_counts, slots = _allocate_nodes(np.append(counts, 0) + 1)
    num_leaves = len(counts) + 1
    _, num_classes = _build_huffman_tree(
        np.arange(num_leaves), node_counts, slots, num_leaves, 1 + BRANCHING_FACTOR
    )
    return ClassTree(*_build_tree_arrays(node_counts, slots, num_leaves, num_classes))


def zero_weights(hash_bits: int) -> np.ndarray:
    """Return all-zero weights ``[feature, row, branch]``, equivalent to a unigram model.

    Each feature has ``2 ** hash_bits`` rows for predicting the cell, and as many again for
    predicting within a cell.
    """
    return np.zeros(
        (len(FEATURE_TEMPLATES), 2 << hash_bits, BRANCHING_FACTOR), np.float32
    )


class Predictor:
    """Scores tokens with the given weights, or trains the weights in place."""

    def __init__(self, tree: ClassTree, weights: np.ndarray):
        self._tree = tree
        self._weights = weights
        self._seen = np.zeros(weights.shape[:2], np.int64)

    def log10_probabilities(self, tokens: TokenBatch, leaves: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token's leaf, given the preceding tokens."""
        return self.score_hashed(compute_feature_hashes(tokens), leaves)

    def score_hashed(self, hashes: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return each leaf's log10 probability, given hashes from ``compute_feature_hashes``."""
        scores = np.zeros(len(leaves))
        for token_idx, _, targets, probabilities in self._decisions(hashes, leaves):
            np.add.at(
                scores,
                token_idx,
                np.log10(probabilities.ravel()[targets].astype(np.float64)),
            )
        return scores

    def learn(self, hashes: np.ndarray, leaves: np.ndarray) -> None:
        """Run one pass of mini-batch gradient descent, updating only the active weights."""
        for _, rows, targets, gradients in self._decisions(hashes, leaves):
            gradients.ravel()[targets] -= 1
            for table, counts, active in zip(self._weights, self._seen, rows):
                prev_counts = counts.take(active)
                np.add.at(counts, active, 1)
                rates = -_LEARNING_RATE / (
                    _INERTIA + counts.take(active) - (1 - _MEMORY) * prev_counts
                )
                _scatter_add(table, active, gradients, rates.astype(np.float32))

    def _paths(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token index and slot of every step on the paths from leaves to root."""
        token_idx = [np.arange(len(leaves))]
        slots = [self._tree.leaf_seats[leaves]]
        while len(slots[-1]):
            parent_slots = self._tree.class_seats.take(slots[-1] // BRANCHING_FACTOR)
            token_idx.append(token_idx[-1][parent_slots >= 0])
            slots.append(parent_slots[parent_slots >= 0])
        return np.concatenate(token_idx), np.concatenate(slots)

    def _decisions(self, hashes: np.ndarray, leaves: np.ndarray) -> Iterator[tuple]:
        """Yield each batch's token indices, active rows, flat target indices and softmaxes."""
        num_buckets = self._weights.shape[1] // 2
        hashes = (hashes >> (65 - num_buckets.bit_length())).view(np.int64)
        ones = np.ones(BRANCHING_FACTOR, np.float32)
        for start in range(0, len(leaves), _BATCH_TOKENS):
            token_idx, slots = self._paths(leaves[start : start + _BATCH_TOKENS])
            token_idx += start
            classes, labels = np.divmod(slots, BRANCHING_FACTOR)
            rows = (
                (hashes.take(token_idx, 1) + classes) & (num_buckets - 1)
            ) + num_buckets * (classes > BRANCHING_FACTOR)
            scores = self._weights[0].take(rows[0], 0)
            for table, active in zip(self._weights[1:], rows[1:]):
                scores += table.take(active, 0)
            np.exp(scores.clip(-20, 20, out=scores), out=scores)
            scores *= self._tree.odds.take(classes, 0)
            scores /= (scores @ ones)[:, None]
            yield token_idx, rows, np.arange(
                len(labels)
            ) * BRANCHING_FACTOR + labels, scores


def _scatter_add(
    table: np.ndarray, rows: np.ndarray, gradients: np.ndarray, rates: np.ndarray
) -> None:
    """Add each gradient, scaled by its rate, to its row, in chunks that fit in the CPU cache."""
    columns = list(_view_as_complex(table))
    for start in range(0, len(rows), _SCATTER_CHUNK_ROWS):
        chunk = slice(start, start + _SCATTER_CHUNK_ROWS)
        updates = np.einsum("ij,i->ij", gradients[chunk], rates[chunk])
        for column, update in zip(columns, _view_as_complex(updates)):
            np.add.at(column, rows[chunk], update)


def _view_as_complex(values: np.ndarray) -> np.ndarray:
    """View pairs of columns as complex numbers, which halves the cost of a scatter-add."""
    return values.view(np.complex64).T


def compute_feature_hashes(
    tokens: TokenBatch, selection: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Return context hashes ``[feature, selected token]``, zero-padding the start of each text."""
    fingerprints = tokens.fingerprints.view(np.uint64)
    positions = positions_within_groups(tokens.counts)[selection]
    lagged = {
        offset: np.roll(fingerprints, offset)[selection] * (positions >= offset)
        for offset in _CONTEXT_OFFSETS
    }
    hashes = np.zeros((len(FEATURE_TEMPLATES), len(positions)), np.uint64)
    for feature_hash, template in zip(hashes, FEATURE_TEMPLATES):
        for offset in template:
            feature_hash += lagged[offset]
            feature_hash *= HASH_STRIDE
    return hashes
