"""Vectorised traversal of many complete binary trees for a block of rows, using one bit per row and split."""

import numpy as np

# Up to this depth, masking all rows at every node is faster than looking up each row's current node.
TOP_LEVELS = 8
PAIRS_AT_ONCE = 240_000


class SplitMasks:
    """Packed bitmasks of the rows that go right at each split. Masks are computed lazily and cached.

    ``codes`` is a byte matrix with one column per data row. Split ``s`` sends a row right if
    ``codes[code_indices[s], row] & bits[s]`` exceeds ``limits[s]``.
    """

    def __init__(
        self,
        codes: np.ndarray,
        code_indices: np.ndarray,
        bits: np.ndarray,
        limits: np.ndarray,
    ):
        self.codes = codes
        self.lines = code_indices
        self.bits = bits
        self.limits = limits
        self.n_rows = codes.shape[1]
        self.masks = np.empty((len(code_indices), -(-self.n_rows // 8)), np.uint8)
        self.is_made = np.zeros(len(code_indices), bool)

    def walk(self, splits: np.ndarray) -> np.ndarray:
        """Return the node position reached by each (tree, row), given each tree's complete levels of splits in level order."""
        if len(missing := splits[~self.is_made[splits]]):
            self._make(np.unique(missing))
        n_trees = len(splits)
        n_levels = splits.shape[1].bit_length()
        n_bytes = self.masks.shape[1]
        positions = np.zeros((n_trees, self.n_rows), np.uint8)
        node_masks = np.full((1, n_trees, n_bytes), 255, np.uint8)
        for depth in range(min(n_levels, TOP_LEVELS)):
            right_masks = self.masks.take(
                splits[:, 2**depth - 1 : 2 ** (depth + 1) - 1].T, axis=0
            )
            right_masks &= node_masks
            positions += positions
            positions += np.unpackbits(
                np.bitwise_or.reduce(right_masks), axis=1, count=self.n_rows
            )
            if depth + 1 < min(n_levels, TOP_LEVELS):
                parent_masks = node_masks
                node_masks = np.empty(
                    (2 * len(right_masks), n_trees, n_bytes), np.uint8
                )
                np.bitwise_xor(parent_masks, right_masks, out=node_masks[::2])
                node_masks[1::2] = right_masks
        for depth in range(TOP_LEVELS, n_levels):
            level_splits = splits[:, 2**depth - 1 : 2 ** (depth + 1) - 1]
            row_idx = np.arange(self.n_rows)
            packed = self.masks[
                np.take_along_axis(level_splits, positions, axis=1), row_idx >> 3
            ]
            positions = 2 * positions.astype(np.intp) + (
                packed >> 7 - (row_idx & 7) & 1
            )
        return positions

    def _make(self, splits: np.ndarray) -> None:
        chunk_size = 1 + PAIRS_AT_ONCE // (self.n_rows + 1)
        for chunk in (
            splits[start : start + chunk_size]
            for start in range(0, len(splits), chunk_size)
        ):
            codes = self.codes.take(self.lines[chunk], axis=0)
            codes &= self.bits[chunk, None]
            self.masks[chunk] = np.packbits(codes > self.limits[chunk, None], axis=1)
        self.is_made[splits] = True


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Faster ``take`` for indices known to be in bounds. Out-of-bounds indices wrap instead of raising."""
    return values.take(indices, mode="wrap")


def take_by_tree(tree_values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Look up ``tree_values[tree, positions[tree, row]]`` for every tree and row."""
    return take_unchecked(tree_values, to_flat_indices(positions, tree_values.shape[1]))


def to_flat_indices(positions: np.ndarray, width: int) -> np.ndarray:
    """Convert positions indexed by (tree, row) to flat indices across trees, with ``width`` positions per tree."""
    if len(positions) == 1:
        return positions
    return (
        positions
        + np.arange(
            0, len(positions) * width, width, np.min_scalar_type(len(positions) * width)
        )[:, None]
    )
