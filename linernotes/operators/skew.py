"""Skew-tolerant joins and sketch merges.

Adaptive query execution does not split a skewed join whose other side was just aggregated on the
same key, as happens when comparing each row with its group. ``join_lookup`` handles this case.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from linernotes.sources.scratch import checkpoint, materialize_with_metrics

# Maximum measured size at which a lookup table is broadcast.
BROADCAST_LIMIT_SETTING = "spark.linernotes.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Keys with fewer rows than this do not cause straggler tasks, regardless of their share of rows.
HOT_KEY_ROWS_SETTING = "spark.linernotes.hotKeyMinRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# Salts are hash-partitioned, so an even distribution requires several per partition.
_SALTS_PER_PARTITION = 8

# Number of shards that keys are sketched in, and number of top keys that each shard reports.
_KEY_SHARDS = 8
_KEYS_PER_SHARD = 512

_MERGE_LANES = 128

HotKeyFinder = Callable[[], dict[int, int]]


class Lookup:
    """A lookup table with few rows per key, checkpointed and sized once for reuse across joins."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.df, metrics = materialize_with_metrics(
            checkpoint, df, bytes=F.sum(_estimate_row_bytes(df))
        )
        broadcast_limit = df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self.is_small = (metrics["bytes"] or 0) <= int(broadcast_limit)

    def attach_to(
        self,
        df: DataFrame,
        how: str = "left",
        values: Sequence[Column | str] | None = None,
        hot: HotKeyFinder | None = None,
    ) -> DataFrame:
        """Join a possibly skewed ``df`` to this lookup (``left``, ``inner``, ``semi`` or ``anti``).

        Within the size limit, the lookup is broadcast and ``df`` is not shuffled. Otherwise, hot
        keys are salted. Detecting them requires a scan of ``df``; a job's joins can share one scan
        by passing a finder from ``build_hot_key_finders`` as ``hot``. ``values`` selects which
        lookup columns to add.
        """
        lookup_df = self.df if values is None else self.df.select(*self.keys, *values)
        if self.is_small:
            return df.join(F.broadcast(lookup_df), self.keys, how)
        salt_counts = hot() if hot else detect_hot_keys(df, self.keys)
        return salted_join(df, lookup_df.hint("merge"), self.keys, how, salt_counts)

    def narrowed_to(self, batch_df: DataFrame) -> "Lookup":
        """Scan a large lookup and filter it to the join keys present in a small ``batch_df``."""
        if self.is_small:
            return self
        batch_keys = batch_df.select(*self.keys).distinct()
        return Lookup(join_lookup(self.df, batch_keys, self.keys, "semi"), self.keys)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` through a single-use ``Lookup``."""
    return Lookup(lookup_df, keys).attach_to(df, how)


def get_hot_key_min_rows(df: DataFrame) -> int:
    """Return the session's minimum row count for a key to be considered hot."""
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Detect keys that would each fill over half of an average shuffle partition.

    Returns a mapping from key hash to a salt count proportional to the key's frequency, most
    frequent first. A frequent-items sketch keeps this to one scan and bounds the result size.
    """
    return build_hot_key_finders(df, keys)[0]()


def no_hot_keys() -> dict[int, int]:
    """Report no hot keys. Use this finder to skip the detection scan when join keys are unique."""
    return {}


def build_hot_key_finders(
    df: DataFrame, *key_sets: Sequence[Column | str]
) -> list[HotKeyFinder]:
    """Build one function per key set that returns its hot keys, as ``detect_hot_keys`` does.

    All key sets are sketched in a single scan, deferred until a join first needs one of them.
    """
    max_tracked = 4 * _KEYS_PER_SHARD
    top_k = _KEYS_PER_SHARD
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k})"

    @cache
    def collect_shard_stats() -> list[Row]:
        key_hashes = F.array(*[F.xxhash64(*keys) for keys in key_sets])
        return (
            df.select("*", sketch_merge_salt())
            .select("lane", F.posexplode(key_hashes).alias("key_set", "key_hash"))
            .groupBy("key_set", F.pmod("key_hash", _KEY_SHARDS).alias("shard"), "lane")
            .agg(
                F.count("*").alias("row_count"),
                F.expr(f"approx_top_k_accumulate(key_hash, {max_tracked})").alias(
                    "sketch"
                ),
            )
            .groupBy("key_set", "shard")
            .agg(F.sum("row_count").alias("row_count"), F.expr(top_k_expr).alias("top"))
            .collect()
        )

    def build_finder(key_set_index: int) -> HotKeyFinder:
        return lambda: _compute_salt_counts(
            df,
            [
                shard
                for shard in collect_shard_stats()
                if shard.key_set == key_set_index
            ],
        )

    return list(map(build_finder, range(len(key_sets))))


def _compute_salt_counts(df: DataFrame, shard_stats: Sequence[Row]) -> dict[int, int]:
    rows_per_partition = sum(
        shard.row_count for shard in shard_stats
    ) / get_shuffle_partitions(df)
    threshold = max(get_hot_key_min_rows(df), rows_per_partition / 2)
    top_keys = sorted(
        ((count, key) for shard in shard_stats for key, count in shard.top),
        reverse=True,
    )
    return {
        key: math.ceil(_SALTS_PER_PARTITION * count / rows_per_partition)
        for count, key in top_keys
        if count >= threshold
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: Mapping[int, int],
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Join with salting on the ``hot`` keys, replicating only the lookup rows for those keys.

    The salt is a hash of ``row_key``, the columns that distinguish rows, if given. Otherwise it
    is the input partition ID, which distributes even identical rows. Neither is random, so a
    retried task sends every row to the same partition as the original attempt.
    """
    if not hot:
        return df.join(lookup_df, list(keys), how)
    key_hash = F.xxhash64(*keys)
    salt_counts = F.map_from_arrays(F.lit(list(hot)), F.lit(list(hot.values())))
    num_salts = F.when(
        key_hash.isin(list(hot)), F.element_at(salt_counts, key_hash)
    ).otherwise(1)
    salt_source = F.hash(*row_key) if row_key else F.spark_partition_id()
    salted_df = df.withColumn("_salt", F.pmod(salt_source, num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def sketch_merge_salt() -> Column:
    """Return a salt column, ``lane``, to group by when merging sketches in two stages.

    Without it, a single task would merge a group's partial sketches from every scan task.
    """
    return (F.spark_partition_id() % _MERGE_LANES).alias("lane")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size as 8 bytes per field plus its variable-length values."""
    size = F.lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            size += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return size
