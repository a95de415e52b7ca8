"""Skew-resistant joins that avoid sending all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.strings import look_up
from tillflow.operators.layout import estimated_bytes

_SAMPLED_ROWS_PER_SHARD = 100
_MAX_SALTED_KEYS = 100
_BYTES_PER_HASHED_ROW = 48


def null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``right``, which must have one row per key, treating null keys as equal.

    Aggregating and joining back replaces a window over the key, which would send a hot key to one
    task. Spark broadcasts ``right`` if it is small at runtime, and otherwise splits the skewed
    partition. Skew splitting requires both join sides to come directly from a shuffle. The
    null-safe comparison ensures this because it hashes differently from the preceding aggregation.
    """
    aliases = {key: f"_attached_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, max_bytes: int = 16 * 2**20) -> DataFrame:
    """Add a broadcast hint to a stored DataFrame if its measured size is at most ``max_bytes``."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _BYTES_PER_HASHED_ROW
    if estimated_bytes(df) > max_bytes:
        return df
    measured_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if measured_bytes <= max_bytes else df


def can_hash_join(
    large: DataFrame, small: DataFrame, max_bytes: int = 8 * 2**20
) -> bool:
    """Check that ``small`` is estimated to fit both ``large`` and ``max_bytes`` per partition."""
    num_partitions = (
        large.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    return estimated_bytes(small) <= min(
        estimated_bytes(large), max_bytes * num_partitions
    )


def hash_join(large: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Perform an inner hash join with ``small`` as the build side, without sorting ``large``.

    Each task holds only its partition of ``small`` regardless of skew in ``large``, and Spark can
    still split skewed partitions. The build side cannot spill, so check `can_hash_join` first.
    """
    conf = large.sparkSession._jsparkSession.sessionState().conf()
    if estimated_bytes(small) <= conf.autoBroadcastJoinThreshold():
        return large.join(small, key)
    return large.join(small.hint("shuffle_hash"), key)


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    salt_by: str,
    rows_per_shard: int = 50_000,
) -> DataFrame:
    """Perform an inner join, salting the hot keys of ``large`` to spread them across tasks.

    Hot keys are detected by sampling. Their rows are sharded by a hash of the ``salt_by`` column,
    and the matching rows of ``small`` are replicated to each shard. Other keys are not salted and
    rely on Spark's built-in skew handling. The result is the same as that of a plain join.
    """
    conf = large.sparkSession._jsparkSession.sessionState().conf()
    if estimated_bytes(small) <= conf.autoBroadcastJoinThreshold():
        return large.join(small, key)
    fraction = min(_SAMPLED_ROWS_PER_SHARD / rows_per_shard, 1.0)
    key_counts = count_by(
        large.select(key).dropna().sample(fraction, seed=0), [key], "sampled"
    )
    shards_needed = F.ceil(F.col("sampled") / fraction / rows_per_shard)
    hot_keys = (
        key_counts.where(shards_needed > 1)
        .orderBy(F.desc("sampled"))
        .limit(_MAX_SALTED_KEYS)
    )
    shards_by_key = dict(
        hot_keys.select(
            key, F.least(shards_needed, F.lit(conf.numShufflePartitions()))
        ).collect()
    )
    if not shards_by_key:
        return large.join(small, key)
    num_shards = F.coalesce(look_up(F.col(key), shards_by_key), F.lit(1))
    salted = large.withColumn("_shard", F.pmod(F.xxhash64(salt_by), num_shards))
    replicated = small.withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    return salted.join(replicated, [key, "_shard"]).drop("_shard")


def count_by(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return the row count per key in a column called ``name``."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))
