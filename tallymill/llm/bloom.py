"""Blocked Bloom filters implemented using only DataFrame functions.

A 64-bit hash selects one 64-bit word of the filter and one bit in each of that word's four lanes,
so a membership test takes a single lookup. A filter has at most ``MAX_FILTER_WORDS`` words, which
bounds its broadcast size. False positives increase as it fills, but there are no false negatives.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import nest_input_columns, unnest_input_columns
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import first_per_group

MAX_FILTER_WORDS = 1 << 22
LANES, LANE_BITS = 4, 16


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter of ``size`` words, storing nonzero words as (``word``, ``bits``) rows."""

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, hashes_df: DataFrame, max_words: int = MAX_FILTER_WORDS
    ) -> "BloomFilter":
        """Build a filter containing every value in the ``hash`` column, at about 16 bits each."""
        bits = _bit_mask(F.col("hash")).alias("bits")
        words_df = hashes_df.select(
            _word_index(F.col("hash"), 1 << 48).alias("word"), bits
        )
        return cls._folded(words_df, min(hashes_df.count() // 4, max_words))

    @classmethod
    def of_repeats(
        cls, hashes_df: DataFrame, max_words: int = MAX_FILTER_WORDS
    ) -> "BloomFilter":
        """Build a filter containing every duplicated value in the ``hash`` column.

        All hashes are inserted into a large, sparse filter that is partially aggregated in each
        task and stays distributed. A duplicate sets no new bits, so its word has more entries than
        any of its lanes has set bits. Only those words are folded into the compact filter that is
        returned.
        """
        row_count = hashes_df.count()
        hash_col = F.col("hash")
        words_df = hashes_df.groupBy(
            _word_index(hash_col, _floor_power_of_two(64 * row_count)).alias("word")
        ).agg(
            F.bit_or(_bit_mask(hash_col)).alias("bits"), F.count("*").alias("entries")
        )
        collisions_df = words_df.filter(
            F.col("entries") > _max_lane_bit_count(F.col("bits"))
        )
        return cls._folded(collisions_df, min(row_count // 8, max_words))

    @classmethod
    def _folded(cls, words_df: DataFrame, target_words: int) -> "BloomFilter":
        size = _floor_power_of_two(target_words)
        grouped = words_df.groupBy(F.col("word").bitwiseAND(size - 1).alias("word"))
        return cls(grouped.agg(F.bit_or("bits").alias("bits")), size)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by ``hash`` into possible matches and definite non-matches, without a shuffle."""
        join_condition = _word_index(F.col("hash"), self.size) == F.col("word")
        joined_df = df.join(F.broadcast(self.words), join_condition, "left")
        unset_bits = F.bitwise_not(F.coalesce("bits", F.lit(0)))
        might_contain = unset_bits.bitwiseAND(_bit_mask(F.col("hash"))) == 0
        return joined_df.filter(might_contain).select(df.columns), joined_df.filter(
            ~might_contain
        ).select(df.columns)


def bloom_filter_distinct(
    df: DataFrame, dedup_cols: list[str], keys_df: DataFrame
) -> DataFrame:
    """Return rows whose 64-bit hash is in single-column ``keys_df``, deduplicated on ``dedup_cols``.

    Definite non-matches and duplicates within a task are dropped before the shuffle.
    """
    (join_key,) = keys_df.columns
    candidates_df, _ = BloomFilter.of(keys_df.toDF("hash")).split(
        nest_input_columns(df, hash=F.col(join_key))
    )
    return lookup_join(
        first_per_group(unnest_input_columns(candidates_df), dedup_cols, dedup_cols),
        keys_df,
        join_key,
        "left_semi",
    )


def _floor_power_of_two(n: int) -> int:
    return 1 << max(n.bit_length() - 1, 0)


def _word_index(hash_col: Column, size: int) -> Column:
    return F.shiftrightunsigned(hash_col, 16).bitwiseAND(size - 1)


def _bit_mask(hash_col: Column) -> Column:
    positions = (
        F.shiftright(hash_col, 4 * lane).bitwiseAND(LANE_BITS - 1).cast("int")
        + lane * LANE_BITS
        for lane in range(LANES)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _max_lane_bit_count(bits: Column) -> Column:
    lanes = (F.shiftrightunsigned(bits, lane * LANE_BITS) for lane in range(LANES))
    return F.greatest(
        *(F.bit_count(lane.bitwiseAND((1 << LANE_BITS) - 1)) for lane in lanes)
    )
