"""Shard assignment with Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards take turns
claiming their next free slot (Eisenbud et al., "Maglev: A Fast and Reliable Software Network
Load Balancer"). Shards are balanced to within one slot, and adding or removing one moves few rows
between the others. Assigning a row takes one hash and one lookup in the broadcast table.
"""

import hashlib
import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, xxhash64

from feedworks.functions.names import column
from feedworks.llm.corpus import temp_column_name
from feedworks.llm.expressions import nested_literal

# The lookup table is broadcast. Its size scales with the shard count, not the row count.
MAX_SLOTS = 2_000_000


@dataclass(frozen=True)
class ShardTable:
    """Lookup table from ``size`` slots to shards. ``weights`` maps shard ids to relative weights.

    ``size`` must be prime and should be at least 100 times the number of shards. Keep it fixed
    when adding or removing shards, since changing it reassigns nearly every row.
    """

    weights: Mapping[int, float]
    size: int = 65_537

    def __post_init__(self) -> None:
        if not self.weights or not all(
            0 < weight < math.inf for weight in self.weights.values()
        ):
            raise ValueError("Give at least one shard, and each a positive weight.")
        if not len(self.weights) <= self.size <= MAX_SLOTS or not _is_prime(self.size):
            raise ValueError(
                f"The size must be a prime from the shard count to {MAX_SLOTS:,}."
            )

    @classmethod
    def even(cls, num_shards: int, size: int = 65_537) -> "ShardTable":
        """Create a table of equally weighted shards, numbered from 0."""
        return cls(dict.fromkeys(range(num_shards), 1.0), size)

    @cached_property
    def owners(self) -> list[int]:
        """The shard assigned to each slot. Shards claim slots in proportion to their weights."""
        owners = [None] * self.size
        preferences = {shard: self._preferences(shard) for shard in self.weights}
        turn_heap = sorted(
            (1 / weight, shard, 1) for shard, weight in self.weights.items()
        )
        for _ in range(self.size):
            _, shard, turn = turn_heap[0]
            owners[
                next(slot for slot in preferences[shard] if owners[slot] is None)
            ] = shard
            heapq.heapreplace(
                turn_heap, ((turn + 1) / self.weights[shard], shard, turn + 1)
            )
        return owners

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a DataFrame with ``slot`` and ``shard`` columns."""
        slots = posexplode(nested_literal(self.owners, "array<int>")).alias(
            "slot", "shard"
        )
        return spark.range(1, numPartitions=1).select(slots)

    def _preferences(self, shard: int) -> Iterator[int]:
        """Return the shard's slot permutation. With a prime size, any stride visits every slot."""
        seed = int.from_bytes(hashlib.sha256(str(shard).encode()).digest())
        seed, offset = divmod(seed, self.size)
        stride = seed % (self.size - 1) + 1
        return ((offset + step * stride) % self.size for step in range(self.size))


def assign_shards(
    df: DataFrame,
    table: ShardTable,
    keys: Sequence[str] = ("doc_id",),
    output: str = "shard",
) -> DataFrame:
    """Add each row's shard as the ``output`` column, replacing any existing column of that name.

    No shuffle is required. The shard depends only on ``keys``, so rows with equal keys, including
    duplicates, share a shard. Null is a valid key. Empty input returns an empty DataFrame.
    """
    slot_col = temp_column_name("slot")
    shard_col = temp_column_name("shard")
    lookup_df = broadcast(table.frame(df.sparkSession).toDF(slot_col, shard_col))
    hashed_df = df.withColumn(
        slot_col, pmod(xxhash64(*map(column, keys)), lit(table.size))
    )
    return (
        hashed_df.join(lookup_df, slot_col)
        .withColumn(output, col(shard_col))
        .drop(slot_col, shard_col)
    )


def find_moved_rows(
    df: DataFrame,
    old_table: ShardTable,
    new_table: ShardTable,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the rows reassigned by a table change, with their ``old_shard`` and new ``shard``."""
    sharded_df = assign_shards(
        assign_shards(df, old_table, keys, "old_shard"), new_table, keys
    )
    return sharded_df.where(col("old_shard") != col("shard"))


def write_shards(
    df: DataFrame, table: ShardTable, folder: str, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write ``df`` as Parquet to ``folder/shard=N`` and read it back. ``folder`` must not exist.

    Spark splits large shards across tasks and files, so a hot key does not cause stragglers.
    """
    sharded_df = assign_shards(df, table, keys)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
