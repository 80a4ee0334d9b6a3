"""Balanced-parentheses tree representation, indexed by a range min-max tree over its excess values.

A preorder traversal emits an opening parenthesis on entering a node and a closing one on leaving it.
The *excess* at a position is the number of opening minus closing parentheses up to and including it.
All queries are vectorized over an array of positions.
"""

import numpy as np

from barloom.llm.kernels import lengths_to_offsets

_BLOCK_SIZE = 64
_INT64_MAX = np.iinfo(np.int64).max


class BalancedParentheses:
    def __init__(self, is_open: np.ndarray):
        """Build the index from ``is_open``, which is true for opening parentheses and false for closing ones."""
        blocks = np.pad(is_open, (0, -len(is_open) % _BLOCK_SIZE)).reshape(
            -1, _BLOCK_SIZE
        )
        self._inside = np.cumsum(2 * blocks.astype(np.int8) - 1, axis=1, dtype=np.int8)
        self._before = lengths_to_offsets(self._inside[:, -1])[:-1]

        # Build the tree bottom-up: min and max excess per block, then per two blocks, per four and so on.
        mins = self._before + self._inside.min(axis=1)
        maxs = self._before + self._inside.max(axis=1)
        self._levels = []
        while len(mins) > 1:
            if len(mins) % 2:
                mins = np.append(mins, _INT64_MAX)
                maxs = np.append(maxs, -_INT64_MAX)
            self._levels.append((mins, maxs))
            mins = np.minimum(mins[::2], mins[1::2])
            maxs = np.maximum(maxs[::2], maxs[1::2])

        leaf_pairs = blocks.ravel() & ~np.roll(blocks.ravel(), -1)
        self._leaf_pairs = np.packbits(leaf_pairs, bitorder="little").view("<u8")
        self._leaves_before = lengths_to_offsets(np.bitwise_count(self._leaf_pairs))

    def excess(self, positions: np.ndarray) -> np.ndarray:
        return self._before[positions // _BLOCK_SIZE] + self._inside.ravel()[positions]

    def rank_open(self, positions: np.ndarray) -> np.ndarray:
        """Count the opening parentheses up to and including each position."""
        return (self.excess(positions) + positions + 1) // 2

    def rank_leaf(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, i.e. "()" pairs, that start before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_SIZE)
        prefix_mask = (np.uint64(1) << bit_offsets.astype(np.uint64)) - np.uint64(1)
        return self._leaves_before[blocks] + np.bitwise_count(
            self._leaf_pairs[blocks] & prefix_mask
        )

    def find_close(self, positions: np.ndarray) -> np.ndarray:
        """Find the match of each opening parenthesis: the next position whose excess is one lower."""
        targets, (blocks, bit_offsets) = self.excess(positions) - 1, np.divmod(
            positions, _BLOCK_SIZE
        )
        closes = self._scan(blocks, targets, bit_offsets)
        unmatched = closes < 0
        closes[unmatched] = self._scan(
            self._next_block(blocks[unmatched], targets[unmatched]),
            targets[unmatched],
            np.array([0]),
        )
        return closes

    def _scan(
        self, blocks: np.ndarray, targets: np.ndarray, start_offsets: np.ndarray
    ) -> np.ndarray:
        """Scan each block from ``start_offsets`` and return the first position with the target excess, or -1."""
        relative_targets = (targets - self._before[blocks]).astype(np.int8)
        matches = (self._inside[blocks] == relative_targets[:, None]) & (
            np.arange(_BLOCK_SIZE) >= start_offsets[:, None]
        )
        return np.where(
            matches.any(axis=1), blocks * _BLOCK_SIZE + matches.argmax(axis=1), -1
        )

    def _next_block(self, blocks: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Find the next block containing the target excess.

        Ascend until a right sibling's range contains the target, then descend to its leftmost matching block.
        """
        nodes = np.zeros_like(blocks)
        heights = np.full(len(blocks), -1)
        for height, (mins, maxs) in enumerate(self._levels):
            right = (blocks >> height) | 1
            found = (
                (heights < 0)
                & (right > blocks >> height)
                & (mins[right] <= targets)
                & (targets <= maxs[right])
            )
            nodes[found], heights[found] = right[found], height
        for height, (mins, maxs) in reversed(list(enumerate(self._levels))):
            active = heights > height
            left = 2 * nodes[active]
            nodes[active] = left + (
                (targets[active] < mins[left]) | (maxs[left] < targets[active])
            )
        return nodes
