"""Upserts into plain Parquet, for deployments without a transactional table format."""

import re
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesieve.functions.names import column, quoted
from tablesieve.sources.filesystem import Location, OwnFolder
from tablesieve.sources.writers import write_parquet

_VERSION_DIR_PATTERN = re.compile(
    r"(?P<number>\d{12})-(?P<kind>snapshot|merged|changes)-\w+"
)
_ROWS_DIR = "rows"


class _Version(NamedTuple):
    number: int
    url: str


class KeyedTable:
    """A merge-on-read table with one row per key. Key comparison is null-safe.

    Each upsert writes only its own rows to a new version directory, which is committed once Spark writes
    its success marker. An interrupted upsert therefore leaves the table unchanged. After ``max_changes``
    such deltas, the next upsert compacts them into one to keep reads cheap. Compaction writes a full
    snapshot only once the deltas have reached half the size of the previous snapshot.

    Concurrent writers are not supported. Compacted directories are no longer read. A writer deletes only
    those it created; directories from earlier runs must be cleaned up by a retention policy.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 16
    ):
        self.spark = spark
        self.path = path
        self.keys = tuple(keys)
        self._max_changes = max_changes
        self._root = Location(spark, path)
        self._own_folders: dict[OwnFolder, int] = {}

    def exists(self, before: int | None = None) -> bool:
        """Return whether a committed version exists, considering only versions below ``before`` if given."""
        return bool(self._live_versions(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        versions = self._live_versions(before)
        if not versions:
            raise FileNotFoundError(f"{self.path} holds no finished version")
        return self._merge(self._load(versions))

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert ``df``, replacing existing rows with matching keys. Keys in ``df`` must be unique.

        Streams pass their batch ID as ``version``. Writing the latest version again is treated as a
        replay and leaves the table unchanged.
        """
        versions = self._live_versions()
        latest_version = versions[-1].number if versions else -1
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version}; it cannot take version {version}"
            )
        if version == latest_version:
            # A stateful stream commits its state only when the batch is fully consumed.
            df.write.format("noop").mode("append").save()
        elif not versions:
            self._write(df, version, "snapshot")
        elif len(versions) <= self._max_changes:
            self._write(df, version, "changes")
        else:
            snapshot_bytes, *delta_bytes = (
                Location(self.spark, v.url).size() for v in versions
            )
            version_dfs = [*self._load(versions), df]
            if delta_bytes and 2 * sum(delta_bytes) < snapshot_bytes:
                self._write(self._merge(version_dfs[1:]), version, "merged")
            else:
                self._write(self._merge(version_dfs), version, "snapshot")
            # Retain the just-compacted directories until the next compaction, for in-flight readers.
            self._remove_own_folders(but={version, *(v.number for v in versions)})

    def _live_versions(self, before: int | None = None) -> list[_Version]:
        """List the latest committed snapshot, the latest compacted delta after it, and later deltas, oldest first."""
        versions: list[_Version] = []
        found_merged = False
        for name in reversed(self._root.names()):
            match = _VERSION_DIR_PATTERN.fullmatch(name)
            if not match or (before is not None and int(match["number"]) >= before):
                continue
            data_dir = self._root / name / _ROWS_DIR
            if (
                match["kind"] == "snapshot" or not found_merged
            ) and data_dir.is_complete():
                versions.append(_Version(int(match["number"]), data_dir.url))
                found_merged = match["kind"] == "merged"
                if match["kind"] == "snapshot":
                    break
        return versions[::-1]

    def _load(self, versions: Sequence[_Version]) -> list[DataFrame]:
        snapshot_df = self.spark.read.parquet(versions[0].url)
        reader = self.spark.read.schema(snapshot_df.schema)
        return [snapshot_df, *(reader.parquet(version.url) for version in versions[1:])]

    def _merge(self, version_dfs: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row per key. Only the deltas are aggregated; the base is filtered by an anti join."""
        base_df, *delta_dfs = version_dfs
        if not delta_dfs:
            return base_df
        latest_df = delta_dfs[0]
        if len(delta_dfs) > 1:
            indexed_dfs = (
                df.withColumn("_layer", F.lit(index))
                for index, df in enumerate(delta_dfs)
            )
            latest_df = (
                reduce(DataFrame.unionByName, indexed_dfs)
                .groupBy(*map(quoted, self.keys))
                .agg(
                    F.max_by(F.struct(*map(quoted, base_df.columns)), "_layer").alias(
                        "_row"
                    )
                )
                .select("_row.*")
            )
        changed_keys_df = latest_df.select(
            *[column(key).alias(f"_changed_{key}") for key in self.keys]
        )
        join_condition = [
            column(key).eqNullSafe(column(f"_changed_{key}")) for key in self.keys
        ]
        return base_df.join(changed_keys_df, join_condition, "left_anti").unionByName(
            latest_df
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        folder = self._root.new_folder(f"{version:012d}-{kind}")
        self._own_folders[folder] = version
        write_parquet(df, (folder / _ROWS_DIR).url)

    def _remove_own_folders(self, but: Collection[int]) -> None:
        for folder in [
            folder
            for folder, version in self._own_folders.items()
            if version not in but
        ]:
            folder.remove()
            del self._own_folders[folder]
