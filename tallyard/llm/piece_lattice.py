"""Batched Viterbi segmentation of words into subword pieces.

Words of equal length are stacked into a matrix and processed together, one character per step. At
each step the hashes of all substrings ending at that position are looked up in the sorted piece
hashes. A vectorised argmax then selects the best last piece of every prefix, which serves as its
backpointer.

In a unigram model an arc's score is its piece's log probability. BPE scores are merge priorities
instead, so the highest-scoring path is not the BPE segmentation. However, a piece sequence is the
BPE segmentation if and only if every adjacent pair, encoded on its own, yields the same two pieces.
For BPE an arc therefore scores 0 if its piece can follow the previous piece and -inf otherwise,
which leaves the BPE segmentation as the only valid path.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from tallyard.llm.ragged import Ragged, is_run_start
from tallyard.llm.words import ODD_MULTIPLIER

UNKNOWN = -1

_CELLS_PER_MATRIX = 1 << 16
_TABLE_BITS = 20
_SLOT_SHIFT = np.uint64(64 - _TABLE_BITS)
_CODE_POINT_BITS = 21


class PieceLattice:
    """Segments words into vocabulary ``pieces``. Each character of a piece must also be a piece."""

    def __init__(self, scores: Mapping[str, float], by_merging: bool):
        histories = (
            {piece: _merge_history(piece, scores) for piece in scores}
            if by_merging
            else {}
        )
        usable = [
            piece
            for piece in scores
            if not by_merging or histories[piece][-1][0] == piece
        ]
        hashes = np.array([_hash(piece) for piece in usable], np.uint64)
        self.pieces = [usable[index] for index in np.argsort(hashes)]
        self._keys = np.sort(hashes)
        self._slot_used = np.zeros(1 << _TABLE_BITS, bool)
        self._slot_used[self._keys >> _SLOT_SHIFT] = True
        self._lengths = np.array([len(piece) for piece in self.pieces])
        self._longest = int(self._lengths.max())
        self._scores = np.array([scores[piece] for piece in self.pieces])
        bigrams = {
            ord(a) << _CODE_POINT_BITS | ord(b)
            for piece in usable
            for a, b in pairwise(piece)
        }
        self._spanned_pairs = np.array([*sorted(bigrams), np.iinfo(np.int64).max])
        self._merges = _MergeBoundaryCache(self, histories) if by_merging else None

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes that match a piece, and the matching piece indices."""
        candidates = np.flatnonzero(
            self._slot_used[(hashes >> _SLOT_SHIFT).view(np.int64)]
        )
        piece_indices = np.searchsorted(self._keys[:-1], hashes[candidates])
        is_match = self._keys[piece_indices] == hashes[candidates]
        return candidates[is_match], piece_indices[is_match]

    def score_joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the score of each concatenated pair, or -inf if the result is not a piece."""
        shift = ODD_MULTIPLIER ** self._lengths[right].astype(np.uint64)
        positions, pieces = self.find(self._keys[left] * shift + self._keys[right])
        scores = np.full(len(left), -np.inf)
        scores[positions] = self._scores[pieces]
        return scores

    def segment(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's start offset in ``words.values`` and its index or ``UNKNOWN``."""
        code_points = words.values
        boundaries = self._certain_edges(words)
        lengths = np.diff(boundaries)
        by_length = np.argsort(lengths, kind="stable")
        piece_at = np.full(len(code_points), UNKNOWN, np.int32)
        for group in np.split(
            by_length, np.flatnonzero(is_run_start(lengths[by_length]))
        )[1:]:
            length = int(lengths[group[0]])
            batch_size = max(_CELLS_PER_MATRIX // min(length, self._longest), 1)
            for start in range(0, len(group), batch_size):
                positions = boundaries[
                    group[start : start + batch_size], None
                ] + np.arange(length)
                piece_at[positions] = self._best_paths(code_points[positions])
        is_start = piece_at != UNKNOWN
        is_start[boundaries[:-1]] = True
        starts = np.flatnonzero(is_start)
        return starts, piece_at[starts]

    def _certain_edges(self, words: Ragged) -> np.ndarray:
        """Return the word boundaries, plus a split inside every bigram that no piece contains."""
        pairs = (
            words.values[:-1].astype(np.int64) << _CODE_POINT_BITS | words.values[1:]
        )
        is_split = np.ones(len(words.values) + 1, bool)
        is_split[1:-1] = (
            self._spanned_pairs[np.searchsorted(self._spanned_pairs, pairs)] != pairs
        )
        is_split[words.offsets] = True
        return np.flatnonzero(is_split)

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        """Return the piece starting at each position of a word matrix, or ``UNKNOWN`` if none."""
        num_words, length = words.shape
        all_words = np.arange(num_words)
        best = np.zeros((length + 1, num_words))
        last_piece = np.full((length + 1, num_words), UNKNOWN, np.int32)
        hashes = np.zeros((0, num_words), np.uint64)
        for end, characters in enumerate(
            words.T.astype(np.uint64) + np.uint64(1), start=1
        ):
            # Row n holds the hashes of the substrings of length n + 1 ending at this position.
            hashes = (
                np.vstack([characters, hashes[: self._longest - 1] + characters])
                * ODD_MULTIPLIER
            )
            arcs, pieces = self.find(hashes.ravel())
            row, word = np.divmod(arcs, num_words)
            start = end - 1 - row
            scores = np.full(hashes.shape, -np.inf)
            scores[row, word] = best[start, word] + self._worth(
                last_piece[start, word], pieces
            )
            candidates = np.full(hashes.shape, UNKNOWN, np.int32)
            candidates[row, word] = pieces
            top_row = scores.argmax(axis=0)
            best[end], last_piece[end] = (
                scores[top_row, all_words],
                candidates[top_row, all_words],
            )

        piece_at = np.full(words.shape, UNKNOWN, np.int32)
        word = np.flatnonzero(last_piece[length] != UNKNOWN)
        position = np.full(len(word), length)
        while len(word):
            pieces = last_piece[position, word]
            position = position - self._lengths[pieces]
            piece_at[word, position] = pieces
            word = word[position > 0]
            position = position[position > 0]
        return piece_at

    def _worth(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if not self._merges:
            return self._scores[pieces]
        return np.where(self._merges.may_follow(previous, pieces), 0.0, -np.inf)


class _MergeBoundaryCache:
    """Checks whether BPE preserves the boundary between adjacent pieces, and caches the results."""

    def __init__(self, lattice: PieceLattice, histories: Mapping[str, list[tuple]]):
        self._lattice = lattice
        indices = {piece: index for index, piece in enumerate(lattice.pieces)}
        shape = len(indices), max(map(len, indices))
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        self._next_score = np.full(shape, -np.inf)
        for piece, index in indices.items():
            for step, (first, last, score) in enumerate(histories[piece]):
                self._first[index, step], self._last[index, step] = (
                    indices[first],
                    indices[last],
                )
                self._next_score[index, step] = score
        self._known_pairs = np.full(1 << _TABLE_BITS, -1, np.int64)
        self._answers = np.zeros(1 << _TABLE_BITS, bool)

    def may_follow(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return whether each piece can follow ``previous``.

        ``previous`` is ``UNKNOWN`` at the start of a word, where any piece is allowed.
        """
        pairs = (previous.astype(np.int64) + 1) << 32 | pieces
        slots = (pairs.view(np.uint64) * ODD_MULTIPLIER >> _SLOT_SHIFT).view(np.int64)
        allowed = self._answers[slots]
        miss = np.flatnonzero(self._known_pairs[slots] != pairs)
        if len(miss):
            allowed[miss] = self._stay_apart(previous[miss], pieces[miss])
            self._known_pairs[slots[miss]], self._answers[slots[miss]] = (
                pairs[miss],
                allowed[miss],
            )
        return allowed

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority; return True where none crosses the boundary."""
        is_valid = np.ones(len(left), bool)
        pending = np.flatnonzero(left != UNKNOWN)
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pending):
            left_idx = (left[pending], left_step[pending])
            right_idx = (right[pending], right_step[pending])
            left_score = self._next_score[left_idx]
            right_score = self._next_score[right_idx]
            cross_score = self._lattice.score_joined(
                self._last[left_idx], self._first[right_idx]
            )
            # Ties go to the leftmost merge.
            is_valid[pending] = (cross_score <= left_score) | (
                cross_score < right_score
            )
            left_step[pending] += left_score >= right_score
            right_step[pending] += left_score < right_score
            pending = pending[
                is_valid[pending] & np.isfinite(np.maximum(left_score, right_score))
            ]
        return is_valid


def _hash(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value + ord(character) + 1) * int(ODD_MULTIPLIER) % 2**64
    return value


def _merge_history(
    piece: str, scores: Mapping[str, float]
) -> list[tuple[str, str, float]]:
    """Return (first symbol, last symbol, next merge score) for each BPE merge step of a piece."""
    symbols, states = list(piece), []
    while True:
        merge_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(merge_scores, default=-np.inf)
        states.append((symbols[0], symbols[-1], best_score))
        if best_score == -np.inf:
            return states
        index = merge_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
