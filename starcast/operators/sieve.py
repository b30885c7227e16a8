"""A broadcast Bloom filter for pre-filtering a large table by key without shuffling it."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.session import materialize

# Maximum number of 64-bit words per filter. The default gives about 2% false positives at ten million keys.
BLOOM_FILTER_WORDS_CONF = "spark.starcast.sieveWords"
DEFAULT_BLOOM_FILTER_WORDS = 1 << 21

_BITS_SET_PER_KEY = 3


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter backed by a DataFrame.

    False positives are possible, so downstream steps must do their own exact matching. The filter has one
    row per word and at most `spark.starcast.sieveWords` words regardless of the number of keys, so it is
    safe to broadcast. Overfilling it raises the false positive rate but never causes false negatives.
    """

    _table: DataFrame
    _words: int

    @classmethod
    def of(
        cls, members: DataFrame, key: Column, namespace: Column | None = None
    ) -> BloomFilter:
        """Build a filter from the keys in `members`, optionally scoping membership by `namespace`."""
        num_words = int(
            members.sparkSession.conf.get(
                BLOOM_FILTER_WORDS_CONF, str(DEFAULT_BLOOM_FILTER_WORDS)
            )
        )
        bitmask = F.bit_or(_marks(key, namespace)).alias("_marks")
        return cls(
            members.groupBy(_word(key, num_words).alias("_word")).agg(bitmask),
            num_words,
        )

    def stored(self) -> BloomFilter:
        """Return a materialized copy of the filter that no longer depends on its source table."""
        return replace(self, _table=materialize(self._table))

    def attach(self, df: DataFrame, key: Column) -> DataFrame:
        """Add the `_marks` bitmask column required by `passes`."""
        indexed_df = df.withColumn("_word", _word(key, self._words))
        return indexed_df.join(F.broadcast(self._table), "_word", "left").drop("_word")

    @staticmethod
    def passes(key: Column, namespace: Column | None = None) -> Column:
        bitmask = _marks(key, namespace)
        return F.col("_marks").bitwiseAND(bitmask).eqNullSafe(bitmask)

    def sift(self, df: DataFrame, key: Column) -> DataFrame:
        return self.attach(df, key).filter(self.passes(key)).drop("_marks")


def _word(key: Column, num_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_words))


def _marks(key: Column, namespace: Column | None) -> Column:
    key_hash = F.hash(key) if namespace is None else F.hash(key, namespace)
    positions = (
        F.shiftright(key_hash, 6 * index).bitwiseAND(63)
        for index in range(_BITS_SET_PER_KEY)
    )
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
