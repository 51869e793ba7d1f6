"""Vectorised byte-pair encoding (BPE) using a table of the last piece of each prefix.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is compatible,
meaning that its concatenation encodes to the same two pieces. Each prefix therefore has a unique
last piece: the vocabulary match ending there that is compatible with the last piece of the text
before it. An Aho-Corasick automaton enumerates the matches, and the encoding is recovered by
backtracking through the table. All words in a batch advance together, one character at a time.
"""

import math
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from larder.llm.words import HASH_MULTIPLIER, lengths_to_offsets

NO_PIECE = -1
# Two ids, or an id and an automaton state, are packed into one integer.
ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1
MEMO_BITS = 18
# With fewer active words than this, the overhead of vectorisation outweighs its benefit.
MIN_BATCH_WORDS = 16


class SortedMap:
    """Map keyed by id pairs, with vectorised lookup of packed keys."""

    def __init__(self, entries: dict[tuple[int, int], float], missing: float):
        pairs = sorted(entries)
        self._keys = np.array(
            [a << ID_BITS | b for a, b in pairs] + [np.iinfo(np.int64).max]
        )
        self._values = np.array([entries[pair] for pair in pairs] + [missing])

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return self._values[np.where(self._keys[indices] == keys, indices, -1)]


def memoised(function: Callable[[np.ndarray], np.ndarray]) -> Callable:
    """Cache the recent results of a function of packed pairs in a fixed-size hash table."""
    cache = np.full(1 << MEMO_BITS, -1)

    def lookup(first: np.ndarray | int, second: np.ndarray) -> np.ndarray:
        keys = first << ID_BITS | second
        slots = (keys.view(np.uint64) * HASH_MULTIPLIER >> 64 - MEMO_BITS).view(
            np.int64
        )
        entries = cache[slots]
        misses = np.flatnonzero(entries >> ID_BITS != keys)
        if len(misses):
            encoded = pa.array(keys[misses]).dictionary_encode()
            unique_keys = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            entries[misses] = cache[slots[misses]] = (
                unique_keys << ID_BITS | function(unique_keys)
            )[indices]
        return entries & ID_MASK

    return lookup


class PieceTables:
    """Automaton and merge histories for a vocabulary. `unknown` is the out-of-vocabulary id."""

    def __init__(self, ids: dict[str, int], scores: dict[str, float]):
        self.unknown = max(ids.values()) + 1
        char_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self._symbols = np.full(max(char_ids) + 2, self.unknown)
        self._symbols[list(char_ids)] = list(char_ids.values())
        self._lengths = np.ones(self.unknown + 1, np.int64)
        self._lengths[list(ids.values())] = list(map(len, ids))
        self._longest = max(map(len, ids))
        self._inside_a_piece = SortedMap(
            {(ids[a], ids[b]): 1 for piece in ids for a, b in pairwise(piece)},
            missing=0,
        )
        splits = (
            (piece[:index], piece[index:])
            for piece in ids
            for index in range(1, len(piece))
        )
        self._merge_score = SortedMap(
            {
                (ids[a], ids[b]): scores[a + b]
                for a, b in splits
                if a in ids and b in ids
            },
            -math.inf,
        )

        histories = {piece: _merge_history(piece, scores) for piece in ids}
        steps = [
            (score, ids[a], ids[b])
            for history in histories.values()
            for score, a, b in history
        ]
        self._next_score, self._first_symbol, self._last_symbol = map(
            np.array, zip(*steps)
        )
        self._first_step = np.zeros(self.unknown + 1, np.int64)
        self._first_step[list(ids.values())] = lengths_to_offsets(
            list(map(len, histories.values()))
        )[:-1]
        reachable_pieces = (
            piece for piece, history in histories.items() if history[-1][1] == piece
        )
        self._build_automaton(
            {piece: ids[piece] for piece in reachable_pieces if len(piece) > 1}, ids
        )

    def pieces_ending(
        self, code_points: np.ndarray, word_starts: np.ndarray
    ) -> np.ndarray:
        """Return the id of the encoded piece ending at each character, or `NO_PIECE` if none does."""
        can_join, advance, is_compatible = self._lookups
        symbols = self._symbols.take(code_points, mode="clip")
        # Split wherever no piece spans two adjacent characters; the segments encode independently.
        is_start = np.ones(len(symbols) + 1, bool)
        is_start[1:-1] = can_join(symbols[:-1], symbols[1:]) == 0
        is_start[word_starts] = True
        starts = np.flatnonzero(is_start)

        last_pieces = symbols.copy()
        positions = starts[:-1]
        states = advance(0, symbols[positions])
        for prefix_length in count(2):
            active = np.flatnonzero(~is_start[positions + 1])
            if len(active) < (MIN_BATCH_WORDS if prefix_length > self._longest else 1):
                for position, state in zip(positions[active], states[active]):
                    stop = starts[np.searchsorted(starts, position, "right")]
                    self._continue_alone(last_pieces, range(position + 1, stop), state)
                break
            positions = positions[active] + 1
            states = advance(states[active], symbols[positions])
            ends = positions
            matches = self._longest_match[states]
            while len(pending := np.flatnonzero(matches != NO_PIECE)):
                ends, matches = ends[pending], matches[pending]
                lengths = self._lengths[matches]
                previous_pieces = np.where(
                    lengths == prefix_length, self.unknown, last_pieces[ends - lengths]
                )
                accepted = np.flatnonzero(is_compatible(previous_pieces, matches))
                last_pieces[ends[accepted]] = matches[accepted]
                matches = self._shorter_match[matches]
                matches[accepted] = NO_PIECE

        piece_ids = np.full(len(symbols), NO_PIECE)
        positions = starts[1:] - 1
        while len(positions):
            piece_ids[positions] = last_pieces[positions]
            positions = positions - self._lengths[last_pieces[positions]]
            positions = positions[~is_start[positions + 1]]
        return piece_ids

    def _continue_alone(
        self, last_pieces: np.ndarray, positions: range, state: int
    ) -> None:
        """Finish one long word with scalar lookups, once no match can extend back to its start."""
        _, advance, is_compatible = map(_make_scalar_lookup, self._lookups)
        for position in positions:
            state = advance(state, last_pieces.item(position))
            match = self._longest_match.item(state)
            while match != NO_PIECE:
                if is_compatible(
                    last_pieces.item(position - self._lengths.item(match)), match
                ):
                    last_pieces[position] = match
                    break
                match = self._shorter_match.item(match)

    @cached_property
    def _lookups(self) -> list[Callable]:
        return [
            memoised(function)
            for function in (self._inside_a_piece, self._advance, self._compatible)
        ]

    def _build_automaton(self, pieces: dict[str, int], ids: dict[str, int]) -> None:
        """Build the Aho-Corasick automaton, with one state per piece prefix.

        Each state's failure link points to its longest proper suffix that is also a state.
        """
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)} | {""}
        )
        states = {prefix: state_id for state_id, prefix in enumerate(prefixes)}

        def find_longest_suffix(text: str, candidates: dict[str, int]) -> int:
            while text and text not in candidates:
                text = text[1:]
            return candidates.get(text, NO_PIECE)

        transitions = {
            (states[prefix[:-1]], ids[prefix[-1]]): states[prefix]
            for prefix in prefixes[1:]
        }
        self._child = SortedMap(transitions, missing=0)
        self._fallback = np.array(
            [find_longest_suffix(prefix[1:], states) for prefix in prefixes]
        )
        self._longest_match = np.array(
            [find_longest_suffix(prefix, pieces) for prefix in prefixes]
        )
        self._shorter_match = np.full(self.unknown, NO_PIECE)
        self._shorter_match[list(pieces.values())] = [
            find_longest_suffix(p[1:], pieces) for p in pieces
        ]

    def _advance(self, keys: np.ndarray) -> np.ndarray:
        """Return the next automaton state for each packed (state, symbol) key."""
        next_states = self._child(keys)
        unmatched = np.flatnonzero((next_states == 0) & (keys > ID_MASK))
        if len(unmatched):
            fallback_states = self._fallback[keys[unmatched] >> ID_BITS]
            next_states[unmatched] = self._advance(
                fallback_states << ID_BITS | keys[unmatched] & ID_MASK
            )
        return next_states

    def _compatible(self, keys: np.ndarray) -> np.ndarray:
        """Return whether both pieces of each packed pair form before any merge across their boundary.

        The highest-scoring merge is applied first, with ties going to the leftmost. Nothing merges
        with `unknown`, so it also serves as the start-of-word marker.
        """
        is_compatible = np.ones(len(keys), bool)
        pair_indices = np.flatnonzero(keys >> ID_BITS != self.unknown)
        left_step, right_step = self._first_step[
            np.stack(np.divmod(keys[pair_indices], 1 << ID_BITS))
        ]
        while len(pair_indices):
            left_score = self._next_score[left_step]
            right_score = self._next_score[right_step]
            boundary_keys = (
                self._last_symbol[left_step] << ID_BITS | self._first_symbol[right_step]
            )
            boundary_score = self._merge_score(boundary_keys)
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[pair_indices[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -math.inf
            )
            left_step = left_step + (left_score >= right_score)
            right_step = right_step + (left_score < right_score)
            pair_indices = pair_indices[active]
            left_step = left_step[active]
            right_step = right_step[active]
        return is_compatible


def _make_scalar_lookup(lookup: Callable) -> Callable[[int, int], int]:
    return lru_cache(1 << 16)(
        lambda first, second: lookup(first, np.array([second])).item()
    )


def _merge_history(
    piece: str, scores: dict[str, float]
) -> list[tuple[float, str, str]]:
    """Return (next merge score, first symbol, last symbol) for each step of encoding `piece`."""
    symbols, steps = list(piece), []
    while True:
        merge_scores = [scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
        best_score = max(merge_scores, default=-math.inf)
        steps.append((best_score, symbols[0], symbols[-1]))
        if best_score == -math.inf:
            return steps
        index = merge_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
