"""A keyed permutation of mixed-radix numerals, implemented as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linernotes.llm.rows import let

FEISTEL_ROUNDS = 10

# The longest hex digest prefix that always fits in a non-negative long.
_HEX_DIGITS = 15


def permute(
    digits: Column, radices: Column, key: str, tweak: Column, inverse: bool = False
) -> Column:
    """Map an array of ``digits``, each less than its entry in ``radices``, to another such array.

    Uses a Feistel network. Each round adds a keyed SHA-256 of one half of the digits to the other
    half, digit by digit, alternating halves. ``inverse`` subtracts in reverse round order, so the
    mapping is a bijection. Each ``tweak`` gives an independent permutation.
    The input columns are evaluated many times, so they should be cheap to compute.
    """
    rounds = list(range(FEISTEL_ROUNDS))
    sign = -1 if inverse else 1

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_in_active_half(i: Column) -> Column:
            return (2 * i < F.size(state)) == (round_index % 2 == 0)

        def shift_digit(seed: Column, digit: Column, i: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", seed, i), 256)
            shift = F.conv(F.left(digest, F.lit(_HEX_DIGITS)), 16, 10).cast("long")
            shifted = F.pmod(digit + sign * shift, radices[i])
            return F.when(is_in_active_half(i), shifted).otherwise(digit)

        fixed_half = F.filter(state, lambda _, i: ~is_in_active_half(i))
        message = F.concat_ws(
            "|",
            F.lit(key),
            tweak,
            _join_with_commas(radices),
            round_index,
            _join_with_commas(fixed_half),
        )
        return let(
            F.sha2(message, 256),
            lambda seed: F.transform(
                state, lambda digit, i: shift_digit(seed, digit, i)
            ),
        )

    initial_state = digits.cast("array<long>")
    return F.aggregate(
        F.lit(rounds[::-1] if inverse else rounds), initial_state, apply_round
    )


def _join_with_commas(numbers: Column) -> Column:
    return F.array_join(numbers.cast("array<string>"), ",")
