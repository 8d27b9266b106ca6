"""Keyed permutations of mixed-radix numbers, implemented as Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    concat_ws,
    get,
    lit,
    pmod,
    sequence,
    sha2,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cohortspark.functions.arrays import evaluate_once

ROUNDS = 10


def feistel(
    digits: Column, radices: Column, tweak: Column, key: bytes, inverse: bool = False
) -> Column:
    """Apply a keyed permutation to ``digits``. Each input and output digit is less than its entry in ``radices``.

    Uses an alternating Feistel network whose halves are the even and odd positions. Each round adds a keyed
    SHA-256 of one half to the other, and the inverse subtracts it. Each ``tweak`` selects a different permutation.
    """

    def apply_round(state: Column, round_no: Column) -> Column:
        fixed_half = F.filter(state, lambda _, position: position % 2 != round_no % 2)
        message = concat_ws(
            "|",
            lit(key.hex()),
            tweak,
            round_no,
            fixed_half.cast("array<string>"),
            lit(key.hex()),
        )

        def update_half(round_hash: Column) -> Column:
            def shift_digit(digit: Column, position: Column) -> Column:
                radix = get(radices, position)
                offset = pmod(xxhash64(round_hash, position), radix)
                shifted = pmod(
                    digit - offset if inverse else digit + offset, radix
                ).cast("int")
                return when(position % 2 == round_no % 2, shifted).otherwise(digit)

            return transform(state, shift_digit)

        return evaluate_once(sha2(message, 256), update_half)

    first_round, last_round = (ROUNDS, 1) if inverse else (1, ROUNDS)
    return aggregate(
        sequence(lit(first_round), lit(last_round)),
        digits.cast("array<int>"),
        apply_round,
    )


def successor(digits: Column, radices: Column, step: int) -> Column:
    """Increment (``step=1``) or decrement (``step=-1``) a mixed-radix number, wrapping around at either end."""
    overflows = zip_with(
        digits,
        radices,
        lambda digit, radix: (digit + step < 0) | (digit + step >= radix),
    )

    def propagate_carry(carry_end: Column) -> Column:
        def shift_digit(digit: Column, position: Column) -> Column:
            shifted = pmod(digit + step, get(radices, position))
            return when((carry_end == 0) | (position < carry_end), shifted).otherwise(
                digit
            )

        return transform(digits, shift_digit)

    return evaluate_once(array_position(overflows, False), propagate_carry)


def derange(
    digits: Column, radices: Column, tweak: Column, key: bytes, inverse: bool = False
) -> Column:
    """Apply a keyed permutation with no fixed points: encrypt, increment, then decrypt.

    A plain cipher has one fixed point per format on average, which would leave that value unmasked.
    """
    shifted = evaluate_once(
        feistel(digits, radices, tweak, key),
        lambda ciphertext: successor(ciphertext, radices, -1 if inverse else 1),
    )
    return feistel(shifted, radices, tweak, key, inverse=True)
