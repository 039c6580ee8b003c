"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each key is assigned to the shard with the highest score. A score depends only on the key, the shard
index and the shard weight. Adding a shard therefore only moves records into it, removing one only
moves its own records, and every record is assigned independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    row_number,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from saleclock.functions import ColumnOrName
from saleclock.llm.columns import deterministic_uniform
from saleclock.operators.reshape import get_shuffle_partitions


def rendezvous_shard(
    key: ColumnOrName, weights: Sequence[float], seed: int = 0
) -> Column:
    """Return the zero-based shard index for a key.

    Keys are distributed in proportion to `weights`; a weight of 0 disables a shard. Null is a valid
    key. The hash depends on the key's data type, so that type must stay the same.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("Shard weights must not be negative, and one must be positive")

    def score_shard(weight: Column, shard: Column) -> Column:
        score = weight / -log(deterministic_uniform(lit(seed), key, shard))
        return struct(score.alias("offer"), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame,
    key: str,
    weights: Sequence[float],
    seed: int = 0,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add or replace the `shard` and `slot` (position within the shard) columns.

    Slots are contiguous from 0, in a pseudorandom order determined by `seed`. Rows with the same
    key, including null, get the same shard and distinct slots, with the `ties` columns as
    tiebreakers. Other columns pass through unchanged, and empty input gives empty output.

    Each shard is numbered in blocks, offset by the row count of the preceding blocks, so no task
    has to sort a whole shard or all the rows of a hot key. The input is scanned twice.
    """
    block_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    sort_hash = xxhash64(key, *ties, lit(seed))
    sharded_df = df.select(
        struct("*").alias("row"),
        rendezvous_shard(key, weights, seed).alias("shard"),
        shiftright(sort_hash, 64 - block_bits).alias("block"),
        struct(sort_hash.alias("draw"), key, *ties).alias("order"),
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("block"))
    block_offsets_df = (
        sharded_df.groupBy("shard", "block")
        .count()
        .withColumn("first", running_count - col("count"))
    )
    block_row_number = row_number().over(
        Window.partitionBy("block", "shard").orderBy("order")
    )
    slot = col("first") + block_row_number - 1
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    numbered_df = sharded_df.join(block_offsets_df, ["block", "shard"]).withColumn(
        "slot", slot
    )
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory, as Parquet files in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def find_shard_moves(
    df: DataFrame,
    key: str,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    seed: int = 0,
) -> DataFrame:
    """Return keys reassigned by a shard or weight change, with `from_shard` and `to_shard`."""
    return df.select(
        key,
        rendezvous_shard(key, old_weights, seed).alias("from_shard"),
        rendezvous_shard(key, new_weights, seed).alias("to_shard"),
    ).where("from_shard <> to_shard")
