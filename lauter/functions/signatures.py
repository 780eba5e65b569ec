"""Bitmap signatures of sets (Sandes, Teodoro and Melo, Information Systems 2020).

Each element sets one of 256 bits. A bit set in one signature but not in another proves that an
element is missing from the second set. Counting these bits takes a few machine instructions and
prunes nearly all dissimilar pairs before their sets or texts are compared.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bitwise_not,
    call_function,
    lit,
    pmod,
    shiftright,
    when,
)

from lauter.functions.columns import ColumnOrName, sum_of

SIGNATURE_COLUMNS = tuple(f"signature_{word}" for word in range(4))


def compute_signature(hashes: ColumnOrName) -> dict[str, Column]:
    """Compute the ``SIGNATURE_COLUMNS`` for a set given as an array of hashes."""
    zero, one = (lit(number).cast("bigint") for number in (0, 1))

    def compute_word(index: int) -> Column:
        def set_bit(acc: Column, hash_value: Column) -> Column:
            is_in_word = (
                pmod(shiftright(hash_value, 6), len(SIGNATURE_COLUMNS)) == index
            )
            mask = call_function("shiftleft", one, hash_value.bitwiseAND(63))
            return when(is_in_word, acc.bitwiseOR(mask)).otherwise(acc)

        return aggregate(hashes, zero, set_bit)

    return {name: compute_word(index) for index, name in enumerate(SIGNATURE_COLUMNS)}


def min_set_difference_size(left: Column, right: Column) -> Column:
    """Return a lower bound on the size of ``left - right``, given structs with set signatures."""
    return sum_of(
        bit_count(left[word].bitwiseAND(bitwise_not(right[word])))
        for word in SIGNATURE_COLUMNS
    )
