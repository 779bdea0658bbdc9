"""Marginal probability of words over all their segmentations into vocabulary pieces.

A word is a blank and its bytes. Every way of cutting it into pieces counts with
the product of the pieces' probabilities; the forward recursion over the lattice
of pieces adds them all up, in log space. Many words advance together: those of
equal length form one matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from strata.llm.text_arrays import BASE, BYTE_CODES, mix

#: Matrix cells handled at once.
CELLS = 1 << 18


class Lattice:
    """Pieces (byte strings, a blank for the word start) with log probabilities."""

    def __init__(self, pieces: list[bytes], logs: np.ndarray):
        self.pieces, self.logs = pieces, np.asarray(logs, float)
        self.longest = max(map(len, pieces))
        keys = np.array([self._key(p) for p in pieces], np.uint64)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]

    @staticmethod
    def _key(piece: bytes) -> int:
        key = 0
        for byte in piece:
            key = (key * int(BASE) + int(BYTE_CODES[byte])) & 0xFFFFFFFFFFFFFFFF
        return int(mix(np.array([key], np.uint64))[0])

    def _edges(self, letters: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each piece length the piece starting at every place (or -1) and its log probability."""
        codes, found = BYTE_CODES[letters], []
        rolled = np.zeros((letters.shape[0], letters.shape[1] + 1), np.uint64)
        for length in range(1, min(self.longest, letters.shape[1]) + 1):
            rolled = rolled[:, :-1] * BASE + codes[:, length - 1:]
            keys = mix(rolled)
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            piece = np.where(self._keys[at] == keys, self._order[at], -1)
            found.append((piece, np.where(piece >= 0, self.logs[piece], -np.inf)))
        return found

    @staticmethod
    def _sweep(edges: list, n: int, rows: int) -> np.ndarray:
        """Log of the summed probability of all ways to each place."""
        ahead = np.full((n + 1, rows), -np.inf)
        ahead[0] = 0
        for stop in range(1, n + 1):
            for length in range(1, min(len(edges), stop) + 1):
                ahead[stop] = np.logaddexp(ahead[stop], ahead[stop - length] + edges[length - 1][1][:, stop - length])
        return ahead

    def _groups(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers and letters (with the leading blank) of words of equal length."""
        sizes = np.diff(offsets)
        order = np.argsort(sizes, kind="stable")
        edges = np.concatenate(([0], np.flatnonzero(np.diff(sizes[order])) + 1, [len(order)]))
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            if start == stop:
                continue
            n = int(sizes[order[start]])
            step = max(1, CELLS // (n + 1))
            for at in range(start, stop, step):
                rows = order[at:min(at + step, stop)]
                letters = np.full((len(rows), n + 1), ord(" "), np.uint8)
                letters[:, 1:] = data[offsets[rows][:, None] + np.arange(n)]
                yield rows, letters

    def word_logs(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log marginal probability of each word that ``offsets`` delimits in ``data``."""
        out = np.zeros(len(offsets) - 1)
        for rows, letters in self._groups(data, offsets):
            out[rows] = self._sweep(self._edges(letters), letters.shape[1], len(rows))[-1]
        return out

    def expected_uses(self, data: np.ndarray, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected number of uses of every piece in words that occur ``counts`` times."""
        uses = np.zeros(len(self.pieces))
        for rows, letters in self._groups(data, offsets):
            n, edges = letters.shape[1], self._edges(letters)
            ahead = self._sweep(edges, n, len(rows))
            mirrored = [(None, logs[:, ::-1]) for _, logs in edges]
            behind = self._sweep(mirrored, n, len(rows))[::-1]
            for length, (piece, logs) in enumerate(edges, 1):
                share = np.exp(ahead[:n - length + 1].T + logs + behind[length:].T - ahead[-1][:, None])
                used = piece >= 0
                uses += np.bincount(piece[used], (share * counts[rows][:, None])[used], minlength=len(uses))
        return uses
