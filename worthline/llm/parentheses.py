"""Balanced parentheses encoding of an ordered tree, with a range min-max index over the excess.

A node opens when a depth-first traversal enters it and closes when it leaves. The excess at a
position is the number of nodes that are open there, so a node closes at the first later position
whose excess is one less than its own (Navarro and Sadakane, 2014, arXiv:0905.0768).
"""

import numpy as np

BLOCK_SIZE = 16


class Parentheses:
    """A parenthesis sequence, with ``bits`` true for ``(``. Queries take arrays of positions."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.excess = np.cumsum(np.where(bits, 1, -1), dtype=np.int32)
        self._leaves = np.cumsum(np.append(False, bits[:-1] & ~bits[1:]))
        # Level 0 is the excess itself; each higher level stores the min and max of each block below.
        self._levels, mins, maxs = [], self.excess, self.excess
        while True:
            pad_width = (0, BLOCK_SIZE - len(mins) % BLOCK_SIZE)
            mins = np.pad(mins, pad_width, constant_values=len(bits)).reshape(
                -1, BLOCK_SIZE
            )
            maxs = np.pad(maxs, pad_width, constant_values=-1).reshape(-1, BLOCK_SIZE)
            self._levels.append((mins, maxs))
            if len(mins) == 1:
                break
            mins, maxs = mins.min(axis=1), maxs.max(axis=1)

    @classmethod
    def of_sorted_paths(
        cls, lengths: np.ndarray, lcp_lengths: np.ndarray
    ) -> "Parentheses":
        """Build a trie from each path's length and longest common prefix with the previous path."""
        n_opens = lengths - lcp_lengths
        n_closes = lengths - np.append(lcp_lengths[1:], 0)
        run_lengths = np.column_stack([n_opens, n_closes]).ravel()
        descendant_bits = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        return cls(np.concatenate([[True], descendant_bits, [False]]))

    def rank_open(self, positions: np.ndarray) -> np.ndarray:
        """Count the opening parentheses up to and including each position."""
        return (positions + 1 + self.excess[positions]) // 2

    def rank_leaves(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, or ``()`` pairs, closed up to and including each position."""
        return self._leaves[positions]

    def find_close(self, positions: np.ndarray) -> np.ndarray:
        """Return the position of the matching closing parenthesis for each opening position."""
        return self._search_forward(0, positions + 1, self.excess[positions] - 1)

    def _search_forward(
        self, level: int, starts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Find the first entry on ``level``, at or after each start, whose range contains the target."""
        matches = self._scan_block(level, starts, targets)
        misses = np.flatnonzero(matches < 0)
        if len(misses):
            blocks = self._search_forward(
                level + 1, starts[misses] // BLOCK_SIZE + 1, targets[misses]
            )
            matches[misses] = self._scan_block(
                level, blocks * BLOCK_SIZE, targets[misses]
            )
        return matches

    def _scan_block(
        self, level: int, starts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Search forward within each start's own block, returning -1 where there is no match."""
        (mins, maxs), (blocks, offsets) = self._levels[level], np.divmod(
            starts, BLOCK_SIZE
        )
        in_range = (mins[blocks] <= targets[:, None]) & (
            targets[:, None] <= maxs[blocks]
        )
        in_range &= np.arange(BLOCK_SIZE) >= offsets[:, None]
        return np.where(
            in_range.any(axis=1), blocks * BLOCK_SIZE + in_range.argmax(axis=1), -1
        )
