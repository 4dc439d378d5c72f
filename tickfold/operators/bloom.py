"""A Bloom filter over day keys, stored as a DataFrame so it can scale to any size.

Each key sets a few bits in one 64-bit word (a register-blocked Bloom filter). Building aggregates
by word index and probing joins on it, and hashing distributes both evenly.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tickfold.functions.bits import one_bit
from tickfold.model import DAY_KEY

# 4 keys per word and 6 bits per key give a false positive rate of about 0.5 percent.
_DAYS_PER_WORD = 4
_BITS_PER_DAY = 6
_MIN_WORDS = 1024


def required_words(num_keys: int) -> int:
    """Return the filter size in words for about ``num_keys`` distinct day keys."""
    return max(_MIN_WORDS, num_keys // _DAYS_PER_WORD)


def build(df: DataFrame, words: int) -> DataFrame:
    """Build a filter from the day keys in ``df``, with the ``bits`` of each non-zero ``word``."""
    return df.groupBy(_word_index(words)).agg(bit_or(_bits()).alias("bits"))


def probe(keys_df: DataFrame, filter_df: DataFrame, words: int) -> DataFrame:
    """Return the day keys with a ``surely_new`` flag, never true for a key in the filter."""
    matched_bits = coalesce("bits", lit(0)).bitwiseAND(_bits())
    joined_df = keys_df.select(*DAY_KEY, _word_index(words)).join(
        filter_df, "word", "left"
    )
    return joined_df.select(*DAY_KEY, (matched_bits != _bits()).alias("surely_new"))


def _hash(salt: str) -> Column:
    return xxhash64(lit(salt), col("instrument_id").cast("bigint"), "trade_date")


def _word_index(words: int) -> Column:
    return pmod(_hash("word"), lit(words)).alias("word")


def _bits() -> Column:
    """Return the day key's bitmask. Each bit position comes from six bits of the hash."""
    positions = [
        shiftrightunsigned(_hash("bits"), 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_DAY)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), map(one_bit, positions))
