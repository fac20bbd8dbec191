"""Parquet tables with atomic commits that are safe against job failures and retries.

Every write is staged in a hidden directory, then renamed to ``commit=<number>-<kind>-<label>``.
Readers never see a partial write, and stored files are never modified or deleted. This requires a
single writer per table and a file system with atomic renames, as streaming checkpoints do.

Rows with an integer `PARTITION_COLUMN`, usually their day, are partitioned by it within the commit.
With partition pruning, the cost of a read depends on the partitions requested, not the table's age.
"""

import json
import logging
import re
import threading
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinmill.operators.latest import last_per_key
from coinmill.runtime import new_work_folder
from coinmill.sources.storage import Storage

logger = logging.getLogger(__name__)

PARTITION_COLUMN = "part"

# A commit appends rows (add), overwrites its partitions (parts), or overwrites the table (all).
_COMMIT_PATTERN = re.compile(
    r"commit=(?P<number>\d+)-(?P<kind>add|parts|all)-(?P<label>[\w.-]*)", re.ASCII
)
_SCHEMA_FILE = "_schema.json"
_CHANGE = "_change"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A commit and one of its partition directory names, or "" if the commit is unpartitioned.
CommitPartition = tuple[re.Match, str]


class Table:
    """A table that supports appends and full overwrites."""

    _part_column = PARTITION_COLUMN

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._storage = Storage(spark, self.path)
        self._listed: dict[str, tuple[re.Match, list[str]]] = {}
        self._lock = threading.RLock()

    @classmethod
    def scratch(cls, spark: SparkSession, name: str, **options):
        """Create a scratch table in the cluster's shared working directory."""
        return cls(spark, new_work_folder(spark, name), **options)

    def side_table(self, name: str, key: Sequence[str] = ()) -> "Table":
        """Return a nested table for job state, hidden from readers of this table."""
        path = f"{self.path}/_{name}"
        return KeyedTable(self.spark, path, key) if key else Table(self.spark, path)

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return bool(self._commits())

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given ``partitions``, unaffected by later writes."""
        return self._scan(self._pieces(partitions))

    def folders(self) -> list[str]:
        """Return the directories that make up the current snapshot."""
        return self._folders(self._pieces())

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append rows and return them as stored.

        ``label`` is an idempotency key: if a commit with that label already exists, nothing is
        written and that commit's rows are returned. This makes labelled writes safe to retry.
        """
        return self._scan(self._pieces_of(self._commit(df, "add", label)))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and return the result."""
        self._commit(df, "all")
        return self.read()

    def appending(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Stage an `append`, yield the staged rows, and commit unless the block raises."""
        return self._pending(df, "add")

    def replacing(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Stage a `replace`, yield the staged rows, and commit unless the block raises."""
        return self._pending(df, "all")

    def superseded(self) -> list[str]:
        """Return the directories that new reads no longer use. Cleanup is up to the table owner."""
        active = set(self._pieces())
        entries = (
            entry for commit in self._commits() for entry in self._pieces_of(commit)
        )
        return self._folders([entry for entry in entries if entry not in active])

    def _commits(self) -> list[re.Match]:
        """Return all commits. The listing is cached until another writer starts the next commit."""
        with self._lock:
            if not self._listed or self._storage.is_file(self._next_mark()):
                matches = map(
                    _COMMIT_PATTERN.fullmatch,
                    self._storage.matching(self.path, "commit=*"),
                )
                listing = {commit[0]: (commit, []) for commit in matches if commit}
                for partition_path in self._storage.matching(
                    self.path, f"commit=*/{self._part_column}=*"
                ):
                    commit, partition = partition_path.split("/")
                    if commit in listing:
                        listing[commit][1].append(partition)
                self._listed = {
                    name: self._listed.get(name, entry)
                    for name, entry in listing.items()
                }
            return [commit for commit, _ in self._listed.values()]

    def _next_number(self) -> int:
        return (
            int(next(reversed(self._listed.values()))[0]["number"]) + 1
            if self._listed
            else 0
        )

    def _next_mark(self) -> str:
        return f"{self.path}/_begun/{self._next_number()}"

    def _pieces_of(self, commit: re.Match) -> list[CommitPartition]:
        return [(commit, partition) for partition in self._listed[commit[0]][1] or [""]]

    def _pieces(
        self, partitions: Collection[int] | None = None
    ) -> list[CommitPartition]:
        """Return active commit partitions in commit order. Unpartitioned data is never pruned."""
        if not (commits := self._commits()):
            raise FileNotFoundError(f"no table at {self.path}")
        requested = {
            "",
            *(f"{self._part_column}={partition}" for partition in partitions or ()),
        }
        active, overwritten = [], set()
        for commit in reversed(commits):
            entries = [
                entry
                for entry in self._pieces_of(commit)
                if entry[1] not in overwritten
            ]
            active += [
                entry
                for entry in entries
                if partitions is None or entry[1] in requested
            ]
            if commit["kind"] == "all":
                break
            if self._replaces_parts(commit):
                overwritten.update(partition for _, partition in entries if partition)
        return active[::-1]

    def _replaces_parts(self, commit: re.Match) -> bool:
        return commit["kind"] == "parts"

    def _folders(self, entries: Sequence[CommitPartition]) -> list[str]:
        """Return the entries' paths, using a commit's root if all its partitions are included."""
        counts = Counter(commit[0] for commit, _ in entries)
        full_commits = {
            name
            for name, count in counts.items()
            if count >= len(self._listed[name][1])
        }
        names = (
            c[0] if c[0] in full_commits else f"{c[0]}/{partition}"
            for c, partition in entries
        )
        return [f"{self.path}/{name}" for name in dict.fromkeys(names)]

    def _scan(self, entries: Sequence[CommitPartition]) -> DataFrame:
        latest_commit = entries[-1][0] if entries else self._commits()[-1]
        schema_json = self._storage.read_text(
            f"{self.path}/{latest_commit[0]}/{_SCHEMA_FILE}"
        )
        return self._load(
            self._folders(entries), StructType.fromJson(json.loads(schema_json))
        )

    def _load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        data_schema = StructType(
            [field for field in schema if field.name != PARTITION_COLUMN]
        )
        return self.spark.read.schema(data_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, path: str) -> None:
        partition_cols = [name for name in df.columns if name == self._part_column]
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rebalanced_df = df.hint("rebalance", *partition_cols) if partition_cols else df
        rebalanced_df.write.partitionBy(*partition_cols).parquet(path)

    def _commit(
        self, df: DataFrame, kind: str, label: str = "", emptied: Collection[str] = ()
    ) -> re.Match:
        """Commit ``df`` once per label, overwriting ``emptied`` partitions even without new rows."""

        def find_labelled_commit() -> re.Match | None:
            return next(
                (c for c in reversed(self._commits()) if c["label"] == label), None
            )

        if not (label and find_labelled_commit()):
            self._publish(self._stage(df, emptied), kind, label)
        return find_labelled_commit()

    @contextmanager
    def _pending(self, df: DataFrame, kind: str) -> Iterator[DataFrame]:
        staging_dir = self._stage(df)
        yield self._load([staging_dir], df.schema)
        self._publish(staging_dir, kind)

    def _stage(self, df: DataFrame, emptied: Collection[str] = ()) -> str:
        staging_dir = f"{self.path}/_pending/{uuid.uuid4().hex}"
        self._write(df, staging_dir)
        self._storage.write_text(f"{staging_dir}/{_SCHEMA_FILE}", df.schema.json())
        if PARTITION_COLUMN in df.columns and not self._storage.matching(
            staging_dir, f"{PARTITION_COLUMN}=*"
        ):
            # Add a placeholder partition; a commit with no partitions could never be pruned.
            emptied = emptied or [f"{PARTITION_COLUMN}={_NULL_PARTITION}"]
        for partition in emptied:
            self._storage.write_text(f"{staging_dir}/{partition}/_replaced", "")
        return staging_dir

    def _publish(self, staging_dir: str, kind: str, label: str = "") -> None:
        with self._lock:
            self._commits()
            commit = _COMMIT_PATTERN.fullmatch(
                f"commit={self._next_number():09d}-{kind}-{label}"
            )
            if not commit:
                raise ValueError(
                    f"a label may hold letters, digits, '_', '.' and '-': {label!r}"
                )
            partitions = self._storage.matching(staging_dir, f"{self._part_column}=*")
            self._storage.write_text(self._next_mark(), "")
            self._storage.rename(staging_dir, f"{self.path}/{commit[0]}")
            self._listed[commit[0]] = commit, partitions
        logger.info("wrote %s/%s", self.path, commit[0])


class HistoryTable(Table):
    """A table that adds the ``doc_id`` and ``loaded_at`` columns required by reports on append."""

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append rows with ids above all existing ones, so later corrections take precedence."""
        doc_id = F.monotonically_increasing_id() + self._next_id()
        loaded_at = F.current_timestamp().alias("loaded_at")
        return super().append(df.select(doc_id.alias("doc_id"), "*", loaded_at), label)

    def _next_id(self) -> int:
        for commit in reversed(self._commits()):
            max_id = self._scan(self._pieces_of(commit)).agg(F.max("doc_id")).first()[0]
            if max_id is not None:
                return max_id + 1
        return 0


class JsonTable(Table):
    """A table stored as JSON Lines for import into document stores."""

    _OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.options(**self._OPTIONS).json(path, ignoreNullFields=False)

    def _load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).options(**self._OPTIONS).json(list(paths))


class DailyTable(Table):
    """A table partitioned by ``utc_day``. Appending an existing day overwrites only that day."""

    _part_column = "utc_day"

    def replace_days(self, df: DataFrame, days: Collection[date | None]) -> DataFrame:
        """Overwrite the days present in ``df``, and clear any other partitions in ``days``."""
        emptied = {f"utc_day={day or _NULL_PARTITION}" for day in days}
        return self._scan(self._pieces_of(self._commit(df, "add", emptied=emptied)))

    def _replaces_parts(self, commit: re.Match) -> bool:
        return True

    def _load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)


class KeyedTable(Table):
    """A table with one row per non-null ``key``. A key's `PARTITION_COLUMN` must never change.

    Upserts write only changed rows, which are merged on read with their partition's base version.
    Each partition is compacted independently once it has accumulated ``max_upserts`` upserts.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_upserts: int = 50
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.max_upserts = max_upserts

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the current row for each key, optionally limited to ``partitions``."""
        return self._current(partitions).drop("commit", _CHANGE, PARTITION_COLUMN)

    def read_with_outcome(self) -> DataFrame:
        """Return current rows with their ``outcome`` in the latest upsert, defaulting to 'kept'."""
        latest_commit = self._commits()[-1][0].removeprefix("commit=")
        outcome = F.coalesce(
            F.when(F.col("commit") == latest_commit, F.col(_CHANGE)), F.lit("kept")
        )
        return (
            self._current()
            .withColumn("outcome", outcome)
            .drop("commit", _CHANGE, PARTITION_COLUMN)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` (one row per key) and return the result."""
        return super().replace(df.withColumn(_CHANGE, F.lit("kept")))

    def upsert(
        self, df: DataFrame, withdrawn: DataFrame | None = None, label: str = ""
    ) -> None:
        """Upsert ``df`` (one row per key) and delete the ``withdrawn`` keys, which must be disjoint.

        An optional ``outcome`` column is stored as metadata for `read_with_outcome`, not as row
        data. It must be non-null, and may be 'inserted' only for keys not already in the table.
        """
        if exists := self.exists():
            self._fold_crowded_parts(has_parts=PARTITION_COLUMN in df.columns)
        outcome = F.col("outcome") if "outcome" in df.columns else F.lit("written")
        changes = df.withColumn(_CHANGE, outcome).drop("outcome")
        if withdrawn is not None:
            tombstone_cols = [
                name for name in df.columns if name in (*self.key, PARTITION_COLUMN)
            ]
            tombstones = withdrawn.select(
                *tombstone_cols, F.lit("withdrawn").alias(_CHANGE)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, "add" if exists else "all", label)

    def _fold_crowded_parts(self, has_parts: bool) -> None:
        upsert_counts = Counter(
            partition for commit, partition in self._pieces() if commit["kind"] == "add"
        )
        del upsert_counts[f"{PARTITION_COLUMN}={_NULL_PARTITION}"]
        to_compact = [
            name
            for name, count in upsert_counts.items()
            if name and count >= self.max_upserts
        ]
        if to_compact:
            df = self._current(
                [int(name.partition("=")[2]) for name in to_compact]
            ).drop("commit")
            self._commit(
                df.withColumn(_CHANGE, F.lit("kept")), "parts", emptied=to_compact
            )
        elif not has_parts and upsert_counts[""] >= self.max_upserts:
            self.replace(self.read().orderBy(self.key[-1]))

    def _current(self, partitions: Collection[int] | None = None) -> DataFrame:
        entries = self._pieces(partitions)
        df = self._scan([entry for entry in entries if entry[0]["kind"] != "add"])
        if upsert_entries := [entry for entry in entries if entry[0]["kind"] == "add"]:
            upserts = self._scan(upsert_entries)
            latest_changes = last_per_key(upserts, self.key, ["commit"], df.columns)
            # Exclude inserts, usually the vast majority, as they cannot supersede a base row.
            superseded_keys = upserts.filter(F.col(_CHANGE) != "inserted").select(
                *self.key
            )
            unchanged_df = df.join(superseded_keys, self.key, "left_anti")
            df = unchanged_df.unionByName(latest_changes).select(*df.columns)
        return df.filter(~F.col(_CHANGE).eqNullSafe("withdrawn"))

    def _load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema.add("commit", "string"))
        return reader.option("basePath", self.path).parquet(*paths)
