"""Byte-pair encoding (BPE) merges using one segment tree per word, vectorized across words.

Each leaf stores the (rank, position) of a pair of adjacent symbols, and each internal node the minimum
of its children, so the root is the leftmost pair with the lowest rank. A merge updates three leaves
and their paths to the root, so a word of n bytes takes O(n log n) time in the worst case.
"""

import numpy as np
import pyarrow as pa

from reelmart.llm.vocabulary import Vocabulary

# Number of symbols merged per batch, chosen so that the trees fit in the CPU cache.
_SYMBOLS_PER_BATCH = 1 << 16
# Break-even point: one vectorized step costs as much as a scalar step on this many trees.
_MIN_VECTORIZED_ROWS = 16


def merge_words(words: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply BPE merges and return the token ids of each word."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32)[words.offset :][: len(words) + 1]
    symbols = vocabulary.byte_ids[np.frombuffer(data, np.uint8)[: offsets[-1]]]
    lengths = np.diff(offsets)
    # Use the smallest power of two strictly greater than the length, so that every row ends in padding.
    widths = 1 << np.frexp(lengths)[1]
    for width in np.unique(widths).tolist():
        word_indices = np.flatnonzero(widths == width)
        batch_size = max(1, _SYMBOLS_PER_BATCH // width)
        for batch in np.split(
            word_indices, range(batch_size, len(word_indices), batch_size)
        ):
            mask = np.arange(width) < lengths[batch, None]
            positions = (offsets[batch, None] + np.arange(width))[mask]
            rows = np.full(mask.shape, vocabulary.padding, np.int32)
            rows[mask] = symbols[positions]
            _merge_rows(rows, vocabulary)
            symbols[positions] = rows[mask]
    token_positions = np.flatnonzero(symbols != vocabulary.padding)
    return pa.ListArray.from_arrays(
        np.searchsorted(token_positions, offsets), symbols[token_positions]
    )


class _MinSegmentTrees:
    """Equal-width min segment trees in one flat array. In each, node 1 is the root and node n has children 2n, 2n + 1."""

    def __init__(self, ranks: np.ndarray):
        self.width = ranks.shape[1]
        self.height = self.width.bit_length() - 1
        self.levels = np.arange(self.height + 1)
        nodes = np.zeros((len(ranks), 2 * self.width), np.int64)
        nodes[:, self.width :] = ranks << self.height | np.arange(self.width)
        for level_start in self.width >> self.levels[1:]:
            children = nodes[:, 2 * level_start : 4 * level_start]
            nodes[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self.nodes = nodes.ravel()

    def least(self, tree_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank in each given tree and the leftmost leaf with that rank."""
        roots = self.nodes[tree_ids * (2 * self.width) + 1]
        return roots >> self.height, roots & self.width - 1

    def update(
        self, tree_ids: np.ndarray, leaves: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per given tree and recompute its ancestors as a running minimum over the leaf and path siblings."""
        paths = (tree_ids * (2 * self.width))[:, None] + (
            (leaves + self.width)[:, None] >> self.levels
        )
        values = np.empty_like(paths)
        values[:, 0] = ranks << self.height | leaves
        values[:, 1:] = self.nodes[paths[:, :-1] ^ 1]
        self.nodes[paths] = np.minimum.accumulate(values, axis=1)

    def update_one(self, nodes: memoryview, leaf: int, rank: int) -> None:
        """Set a leaf in a single tree's ``nodes`` and propagate upward, stopping at the first unchanged node."""
        node = leaf + self.width
        value = rank << self.height | leaf
        while node and nodes[node] != value:
            nodes[node] = value
            node, value = node >> 1, min(value, nodes[node ^ 1])


def _merge_rows(rows: np.ndarray, vocabulary: Vocabulary) -> None:
    """Merge each row of ids in place until no ranked pair remains. Each merge replaces its right symbol with padding."""
    width = rows.shape[1]
    no_merge_rank = len(vocabulary.merged)
    symbols = rows.ravel()
    indices = np.arange(rows.size).reshape(rows.shape)
    # Each row is a circular doubly linked list, so its trailing padding also precedes its first symbol.
    next_idx = np.roll(indices, -1, axis=1).ravel()
    prev_idx = np.roll(indices, 1, axis=1).ravel()
    trees = _MinSegmentTrees(
        vocabulary.ranks(symbols, symbols[next_idx]).reshape(rows.shape)
    )
    active_rows = np.arange(len(rows))
    while len(active_rows) >= _MIN_VECTORIZED_ROWS:
        ranks, leaves = trees.least(active_rows)
        mergeable = np.flatnonzero(ranks < no_merge_rank)
        active_rows = active_rows[mergeable]
        row_starts = active_rows * width
        left = row_starts + leaves[mergeable]
        right, before = next_idx[left], prev_idx[left]
        after = next_idx[right]
        symbols[left], symbols[right] = (
            vocabulary.merged[ranks[mergeable]],
            vocabulary.padding,
        )
        next_idx[left], prev_idx[after] = after, left
        trees.update(active_rows, right - row_starts, no_merge_rank)
        trees.update(
            active_rows,
            left - row_starts,
            vocabulary.ranks(symbols[left], symbols[after]),
        )
        trees.update(
            active_rows,
            before - row_starts,
            vocabulary.ranks(symbols[before], symbols[left]),
        )

    # Scalar fallback: finish the last few words, such as a single very long one, one tree at a time.
    symbols, next_idx, prev_idx, merged = map(
        memoryview, (symbols, next_idx, prev_idx, vocabulary.merged)
    )
    for row_start in (active_rows * width).tolist():
        nodes = memoryview(trees.nodes)[2 * row_start : 2 * (row_start + width)]
        while (rank := nodes[1] >> trees.height) < no_merge_rank:
            left = row_start + (nodes[1] & width - 1)
            right, before = next_idx[left], prev_idx[left]
            after = next_idx[right]
            symbols[left], symbols[right] = merged[rank], vocabulary.padding
            next_idx[left], prev_idx[after] = after, left
            trees.update_one(nodes, right - row_start, no_merge_rank)
            trees.update_one(
                nodes,
                before - row_start,
                vocabulary.rank(symbols[before], symbols[left]),
            )
            trees.update_one(
                nodes, left - row_start, vocabulary.rank(symbols[left], symbols[after])
            )
