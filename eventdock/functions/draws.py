"""Deterministic pseudorandom values.

Each value is a hash of a seed, a salt and the row's key columns. Unlike ``rand()``, the result is
stable across repartitioning and task retries.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    lpad,
    pmod,
    regexp_replace,
    shiftrightunsigned,
    xxhash64,
)

from eventdock.functions import ColumnOrName
from eventdock.functions.logic import first_match

DEFAULT_SEED = 42


def draw(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return 64 pseudorandom bits. Different salts give independent values."""
    return xxhash64(lit(seed).cast("bigint"), lit(salt), *key_cols)


def uniform_integer(bits: Column, low: int, high: int) -> Column:
    """Map random bits to a uniform integer from ``low`` to ``high``, inclusive."""
    return pmod(bits, high - low + 1) + low


def uniform_fraction(bits: Column) -> Column:
    """Map random bits to a uniform double in the open interval (0, 1)."""
    return (shiftrightunsigned(bits, 12) + 0.5) / 2**52


def weighted_choice(
    bits: Column, weights: Mapping[str, int] | Mapping[int, int]
) -> Column:
    """Sample a key from ``weights`` with probability proportional to its integer weight."""
    sample = uniform_integer(bits, 1, sum(weights.values()))
    cum_weights = accumulate(weights.values())
    return first_match(
        (sample <= threshold, value) for value, threshold in zip(weights, cum_weights)
    )


def unique_uuid(seed: int, row_id: Column) -> Column:
    """Generate a version 4 UUID that is unique for each bigint ``row_id``.

    Hashing a single bigint is collision-free, and the result includes all 16 hex digits of the hash.
    """
    halves = (
        lpad(F.hex(draw(seed, salt, row_id)), 16, "0")
        for salt in ("id head", "id tail")
    )
    hex_digits = lower(concat(*halves))
    return regexp_replace(
        hex_digits, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-8$4-$5"
    )
