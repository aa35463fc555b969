"""Bloom filter join of a large table to a lookup table that few of its rows match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.skew import Lookup
from linernotes.sources.scratch import stage

# Maximum filter size in 64-bit words, regardless of the number of keys. With five million keys,
# the false positive rate is about 1%.
FILTER_WORDS = 2**20


def bloom_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join, prefiltering ``df`` to reduce the shuffle if the lookup is too big to broadcast."""
    lookup = Lookup(lookup_df, keys)
    candidates = (
        df if lookup.is_small else stage(apply_bloom_filter(df, lookup.df, keys))
    )
    return lookup.attach_to(candidates, "inner")


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` with a blocked Bloom filter of the lookup keys. May keep false positives."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    slot = F.pmod(key_hash, FILTER_WORDS).alias("_slot")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", one, F.pmod(F.shiftright(key_hash, shift), 64).cast("int")
        )
        for shift in (32, 40, 48)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = lookup_df.groupBy(slot).agg(F.bit_or(mask).alias("_word"))
    joined = df.select("*", slot).join(F.broadcast(bloom_filter), "_slot")
    return joined.filter(mask.bitwiseAND(F.col("_word")) == mask).select(*df.columns)
