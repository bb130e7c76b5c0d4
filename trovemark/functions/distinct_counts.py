"""Order-independent HyperLogLog (Flajolet et al., 2007) for approximate distinct counts.

Spark's mergeable sketch depends on insertion order, so duplicating or repartitioning rows changes
its estimate. Here each value is encoded as an *entry*: a register index and a rank. A sketch is an
array of entries. Only the maximum rank per register is used, so sketches merge by concatenation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 15 registers, for a standard error of about 0.6 percent.
_REGISTER_BITS = 15
_REGISTERS = 2**_REGISTER_BITS
_RANK_BITS = 7
_BIAS = 0.7213


def encode_hll_entry(value: Column | str) -> Column:
    """Hash a value and pack its register index (high bits) and rank (low bits) into an integer.

    The rank is the 1-based position of the lowest set bit in the remaining hash bits.
    """
    hashed = F.xxhash64(value)
    remaining_bits = F.shiftrightunsigned(hashed, _REGISTER_BITS)
    register = F.shiftleft(hashed.bitwiseAND(_REGISTERS - 1).cast("int"), _RANK_BITS)
    return register + F.bit_count(remaining_bits.bitwiseXOR(remaining_bits - 1))


def get_register_index(entry: Column | str) -> Column:
    return F.shiftright(entry, _RANK_BITS)


def estimate_cardinality(entries: Column) -> Column:
    """Estimate the number of distinct values from an array of HyperLogLog entries."""

    def make_accumulator(
        last_register: Column, filled_count: Column, harmonic_sum: Column
    ) -> Column:
        return F.struct(
            last_register.alias("last"),
            filled_count.alias("filled"),
            harmonic_sum.alias("weight"),
        )

    def merge_entry(acc: Column, entry: Column) -> Column:
        harmonic_sum = acc["weight"] + F.pow(0.5, entry % 2**_RANK_BITS)
        updated_acc = make_accumulator(
            get_register_index(entry), acc["filled"] + 1, harmonic_sum
        )
        return F.when(get_register_index(entry) == acc["last"], acc).otherwise(
            updated_acc
        )

    def compute_estimate(acc: Column) -> Column:
        empty_count = _REGISTERS - acc["filled"]
        raw_estimate = _BIAS * _REGISTERS**2 / (acc["weight"] + empty_count)
        use_linear_counting = (raw_estimate < 3 * _REGISTERS) & (empty_count > 0)
        linear_estimate = _REGISTERS * F.log(
            F.try_divide(F.lit(_REGISTERS), empty_count)
        )
        return F.round(
            F.when(use_linear_counting, linear_estimate).otherwise(raw_estimate)
        ).cast("bigint")

    entries_desc = F.sort_array(F.array_distinct(entries), asc=False)
    return F.aggregate(
        entries_desc,
        make_accumulator(F.lit(-1), F.lit(0), F.lit(0.0)),
        merge_entry,
        compute_estimate,
    )
