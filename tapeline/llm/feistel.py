"""A keyed permutation of short symbol sequences, implemented as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tapeline.llm.columns import let

ROUNDS = 10


def symbol(value: Column, radix: Column | int) -> Column:
    """Build the struct for one sequence element, with ``value`` in the range ``[0, radix)``."""
    return struct(
        value.cast("bigint").alias("value"), lit(radix).cast("bigint").alias("radix")
    )


def permute(symbols: Column, key: str, tweak: Column) -> Column:
    """Apply a Feistel network to ``symbols`` and return the new values, each still less than its radix.

    The even and odd positions form the two halves. Each round adds to one half offsets derived from
    the SHA-256 of ``key``, ``tweak`` and the other half. Anyone with the key can invert this by
    subtracting the offsets, so distinct sequences never collide.
    """

    def apply_round(values: Column, round_index: Column) -> Column:
        fixed_half = F.filter(
            values, lambda _, position: (position + round_index) % 2 == 1
        ).cast("array<string>")
        seed = concat_ws(
            ":",
            lit(key),
            tweak,
            size(values).cast("string"),
            round_index.cast("string"),
            fixed_half,
        )

        def shift_values(digest: Column) -> Column:
            def shift_value(value: Column, position: Column) -> Column:
                offset = shiftrightunsigned(xxhash64(digest, position), 2)
                return when(
                    (position + round_index) % 2 == 0,
                    (value + offset) % symbols[position]["radix"],
                ).otherwise(value)

            return transform(values, shift_value)

        return let(sha2(seed, 256), shift_values)

    return aggregate(sequence(lit(0), lit(ROUNDS - 1)), symbols["value"], apply_round)
