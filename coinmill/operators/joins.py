"""Joins that handle key skew by salting or broadcasting.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
Here one side is usually an aggregate, so the jobs handle hot keys explicitly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coinmill.runtime import hot_key_threshold, materialize

SALT_COLUMN = "_salt"
_SALTS_COLUMN = "_salts"


class HotKeys:
    """Detects keys that exceed the per-task row threshold and salts them across tasks.

    There are at most two hot keys per shuffle partition, which bounds the size of the broadcast
    hot-key table. Salts are row hashes rather than random values, so a recomputed task sends each
    row to the same partition.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self.key = list(key)
        counts = rows.groupBy(F.xxhash64(*key).alias("_key_hash")).count()
        threshold = hot_key_threshold(
            rows.sparkSession, counts.agg(F.sum("count")).scalar()
        )
        n_salts = F.ceil(F.col("count") / threshold).cast("int").alias(_SALTS_COLUMN)
        hot_keys = (
            counts.select("_key_hash", n_salts)
            .filter(F.col(_SALTS_COLUMN) > 1)
            .toArrow()
        )
        self.n_keys, self._hot = len(hot_keys), hot_keys

    def _with_salt_counts(self, rows: DataFrame) -> DataFrame:
        hot_keys = F.broadcast(rows.sparkSession.createDataFrame(self._hot))
        joined = rows.join(
            hot_keys, F.xxhash64(*self.key) == F.col("_key_hash"), "left"
        )
        return joined.withColumn(
            _SALTS_COLUMN, F.coalesce(_SALTS_COLUMN, F.lit(1))
        ).drop("_key_hash")

    def scatter(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Salt each row by hashing the ``spread_by`` columns, which should vary within a key."""
        salt = F.pmod(F.hash(F.xxhash64(*spread_by)), F.col(_SALTS_COLUMN))
        return (
            self._with_salt_counts(rows)
            .withColumn(SALT_COLUMN, salt)
            .drop(_SALTS_COLUMN)
        )

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join the skewed side, ``rows``, to ``other``, replicating ``other`` once per salt."""
        if not self.n_keys:
            return rows.join(other, self.key, how)
        all_salts = F.explode(F.sequence(F.lit(0), F.col(_SALTS_COLUMN) - 1))
        replicated = (
            self._with_salt_counts(other)
            .withColumn(SALT_COLUMN, all_salts)
            .drop(_SALTS_COLUMN)
        )
        return (
            self.scatter(rows, spread_by)
            .join(replicated, [*self.key, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``rows`` across tasks.

    ``rows`` is evaluated twice, so materialize it first if it is expensive to compute.
    """
    return HotKeys(rows, key).join(rows, other, spread_by, how)


class Lookup:
    """A materialized lookup table with a size estimate, for joining to skewed data.

    The table is broadcast if it fits within ``spark.sql.autoBroadcastJoinThreshold``; otherwise
    the join is salted.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        observation = Observation()
        size = F.sum(F.octet_length(F.to_json(F.struct(*rows.columns))))
        self.rows = materialize(rows.observe(observation, size.alias("bytes")))
        self.key = list(key)
        self.size_bytes = observation.get["bytes"] or 0

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.size_bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= _get_broadcast_threshold(self.rows.sparkSession)

    def join_to(
        self, rows: DataFrame, spread_by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to this table on its key; ``spread_by`` is passed to `salted_join`."""
        if self.is_small:
            return rows.join(F.broadcast(self.rows), self.key, how)
        return salted_join(rows, self.rows, self.key, spread_by, how)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
