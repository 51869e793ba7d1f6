"""Bounded edit distance as a Spark expression, using a banded Myers bit-vector algorithm.

An alignment within the bound can only use diagonals within that bound. The deltas for this band
fit in one machine word, which advances one DP column per character (Hyyrö, "A bit-vector algorithm
for computing Levenshtein and Damerau edit distances", 2003).
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    concat,
    get,
    getbit,
    least,
    lit,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from larder.llm.frames import let

MAX_EDITS = 30


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance, in code points, is at most `max_edits`."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")

    def compute_distance(texts: Column) -> Column:
        # A shared sentinel character keeps both strings non-empty without changing the distance.
        char_arrays = transform(texts, lambda text: split(concat(text, lit(".")), ""))
        return let(
            char_arrays, lambda pair: _banded_distance(pair[0], pair[1], max_edits)
        )

    without_prefix = _strip_common_affix(array(left, right), F.left, F.right)
    distance = compute_distance(_strip_common_affix(without_prefix, F.right, F.left))
    return (F.abs(F.length(left) - F.length(right)) <= max_edits) & (
        distance <= max_edits
    )


def _strip_common_affix(
    pair: Column, take_affix: Callable, take_remainder: Callable
) -> Column:
    """Strip the common prefix or suffix of two strings, finding its length by binary search."""

    def search_and_strip(texts: Column, min_length: Column) -> Column:
        def extend_affix(affix_length: Column, step: Column) -> Column:
            candidate = affix_length + step
            is_common = (candidate <= min_length) & (
                take_affix(texts[0], candidate) == take_affix(texts[1], candidate)
            )
            return when(is_common, candidate).otherwise(affix_length)

        def strip_affix(affix_length: Column) -> Column:
            return transform(
                texts, lambda text: take_remainder(text, F.length(text) - affix_length)
            )

        return aggregate(
            lit([1 << bit for bit in range(30, -1, -1)]),
            lit(0),
            extend_affix,
            strip_affix,
        )

    def strip_pair(texts: Column) -> Column:
        min_length = least(F.length(texts[0]), F.length(texts[1]))
        return let(min_length, lambda length: search_and_strip(texts, length))

    return let(pair, strip_pair)


def _banded_distance(row_chars: Column, column_chars: Column, max_edits: int) -> Column:
    """Return the edit distance of two character arrays, or some value above `max_edits` if exceeded.

    In DP column j, bit t represents row j - max_edits + t. `up` and `down` mark the cells with a
    vertical delta of +1 and -1. The score is tracked along the diagonal of the final cell.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    above_top_mask = (1 << max_edits) - 1
    length_diff = size(row_chars) - size(column_chars)

    def make_state(up: Column, down: Column, score: Column) -> Column:
        masked = [vector.cast("long").bitwiseAND(band_mask) for vector in (up, down)]
        return struct(
            masked[0].alias("up"), masked[1].alias("down"), score.alias("score")
        )

    def advance(state: Column, index: Column) -> Column:
        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = _bitwise_or_all(
                state.down, bitwise_not(_bitwise_or_all(diagonal_zero, state.up))
            )
            horizontal_neg = diagonal_zero.bitwiseAND(state.up)
            shifted_zero = shiftright(diagonal_zero, 1)
            up = _bitwise_or_all(
                horizontal_neg,
                bitwise_not(_bitwise_or_all(shifted_zero, horizontal_pos)),
            )
            score = state.score + 1 - getbit(diagonal_zero, length_diff + max_edits)
            return make_state(up, shifted_zero.bitwiseAND(horizontal_pos), score)

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(state.up) + state.up).bitwiseXOR(
                state.up
            )
            return _bitwise_or_all(carry_bits, match_mask, state.down).bitwiseAND(
                band_mask
            )

        match_bits = [
            when(
                get(row_chars, index + (bit - max_edits)) == column_chars[index],
                1 << bit,
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        ]
        return let(
            let(_bitwise_or_all(*match_bits).cast("long"), compute_diagonal_zero),
            compute_next_state,
        )

    initial_state = make_state(
        lit(band_mask - above_top_mask), lit(above_top_mask), F.abs(length_diff)
    )
    return aggregate(
        sequence(lit(0), size(column_chars) - 1), initial_state, advance
    ).score


def _bitwise_or_all(*vectors: Column) -> Column:
    return reduce(lambda acc, vector: acc.bitwiseOR(vector), vectors)
