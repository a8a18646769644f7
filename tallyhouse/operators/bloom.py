"""A Bloom filter stored as a table, so its size is not limited by a single machine's memory.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key sets bits in only one row, so building is
an aggregation and probing is an equi-join. It uses about 21 bits per key, with a false positive rate under 0.1%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import fits_broadcast

WORD_COLUMNS = ["word_0", "word_1", "word_2", "word_3"]
KEYS_PER_BLOCK = 12
_BITS_PER_POSITION = 6


def _block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).alias("block")


def _masks(key: str) -> dict[str, Column]:
    """Return a bitmask for each word of the key's block, holding the two bits the key sets."""
    key_hash = F.xxhash64(key, F.lit("bits"))

    def bit_mask(hash_index: int) -> Column:
        position = (
            F.shiftright(key_hash, hash_index * _BITS_PER_POSITION)
            .bitwiseAND(63)
            .cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

    return {
        word: bit_mask(2 * index).bitwiseOR(bit_mask(2 * index + 1))
        for index, word in enumerate(WORD_COLUMNS)
    }


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter sized for the distinct non-null keys. Each row stores the block count in ``blocks``."""
    keys_df = df.select(key).dropna()
    num_blocks = (
        keys_df.agg(F.approx_count_distinct(key)).first()[0] // KEYS_PER_BLOCK + 1
    )
    word_aggs = [F.bit_or(mask).alias(word) for word, mask in _masks(key).items()]
    return keys_df.groupBy(_block_index(key, num_blocks)).agg(
        *word_aggs, F.lit(num_blocks).cast("bigint").alias("blocks")
    )


def count_absent_keys(df: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    """Return ``(key, row_count)`` for the non-null keys that are definitely not in the Bloom filter."""
    size_row = bloom_filter.select("blocks").first()
    num_blocks = size_row.blocks if size_row else 1
    might_contain = F.lit(True)
    for word, mask in _masks(key).items():
        might_contain &= F.col(word).bitwiseAND(mask).eqNullSafe(mask)

    def filter_absent(keys_df: DataFrame, filter_df: DataFrame) -> DataFrame:
        return (
            keys_df.select("*", _block_index(key, num_blocks))
            .join(filter_df, "block", "left")
            .filter(~might_contain)
            .select(*keys_df.columns)
        )

    def count_by_key(keys_df: DataFrame) -> DataFrame:
        return keys_df.groupBy(key).agg(F.count("*").alias("row_count"))

    non_null_keys = df.select(key).dropna()
    if fits_broadcast(bloom_filter):
        return count_by_key(filter_absent(non_null_keys, F.broadcast(bloom_filter)))
    return filter_absent(count_by_key(non_null_keys), bloom_filter)
