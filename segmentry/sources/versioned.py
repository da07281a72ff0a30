"""Versioned Parquet tables that are written incrementally, one version per batch.

Each batch is written to its own directory and becomes visible only once the write is committed. An interrupted write
therefore leaves the previous state readable, and a replayed batch is detected by its version number.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, row_number
from pyspark.sql.types import StructType

from segmentry.sources.storage import list_complete_subdirs, is_write_complete

# Number of versions between full snapshots, which bounds how many directories a read has to open.
FULL_COPY_EVERY = 16


class AppendTable:
    """An append-only table whose contents are the union of all its versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed version numbers in ascending order."""
        all_versions = (
            int(name.removeprefix("version="))
            for name in list_complete_subdirs(self.spark, self.path)
        )
        return sorted(
            version for version in all_versions if before is None or version < before
        )

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def write(self, df: DataFrame, version: int) -> None:
        """Write a DataFrame as the given version. No-op if that version is already committed."""
        if not is_write_complete(self.spark, self._folder(version)):
            df.write.mode("overwrite").parquet(self._folder(version))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._read_versions(self.versions(before)).drop("version")

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with the given schema if no version is committed yet."""
        return (
            self.read() if self.versions() else self.spark.createDataFrame([], schema)
        )

    def read_version(self, version: int) -> DataFrame:
        return self._read_versions([version]).drop("version")

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _read_versions(self, versions: list[int]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet.")
        return self.spark.read.option("basePath", self.path).parquet(
            *map(self._folder, versions)
        )


def _versions_since_snapshot(versions: list[int]) -> list[int]:
    snapshot_version = max(versions, default=0) // FULL_COPY_EVERY * FULL_COPY_EVERY
    return [version for version in versions if version >= snapshot_version]


class ExpiringTable(AppendTable):
    """An append table that drops expired rows at each full snapshot. Versions are sequential from 0."""

    def append(self, df: DataFrame, version: int, retention_predicate: str) -> None:
        if version and version % FULL_COPY_EVERY == 0:
            df = self.read(before=version).unionByName(df)
        self.write(df.filter(retention_predicate), version)

    def read(self, before: int | None = None) -> DataFrame:
        return self._read_versions(
            _versions_since_snapshot(self.versions(before))
        ).drop("version")


class KeyedTable(AppendTable):
    """A merge-on-read table that keeps the latest row per key. Versions are sequential from 0."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self.key = key

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Upsert the given rows. Only the changes are written, unless a full snapshot is due."""
        if version > self.next_version():
            raise ValueError(f"{self.path} lacks the versions before {version}.")
        if version and version % FULL_COPY_EVERY == 0:
            changes_df = self._overlay(self.read(before=version), changes_df)
        self.write(changes_df, version)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's contents by skipping ahead to the next snapshot version."""
        self.write(
            df, math.ceil(self.next_version() / FULL_COPY_EVERY) * FULL_COPY_EVERY
        )

    def read(self, before: int | None = None) -> DataFrame:
        active_versions = _versions_since_snapshot(self.versions(before))
        snapshot_df = self._read_versions(active_versions[:1]).drop("version")
        if len(active_versions) == 1:
            return snapshot_df
        changes_df = self._read_versions(active_versions[1:])
        if len(active_versions) > 2:
            latest_first_window = Window.partitionBy(self.key).orderBy(desc("version"))
            changes_df = (
                changes_df.withColumn("age", row_number().over(latest_first_window))
                .filter("age = 1")
                .drop("age")
            )
        return self._overlay(snapshot_df, changes_df.drop("version"))

    def match(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        """Perform a null-safe semi or anti join on the table's key."""
        return left_df.join(
            right_df.selectExpr(f"{self.key} AS other_key"),
            expr(f"{self.key} <=> other_key"),
            how,
        )

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return self.match(base_df, changes_df, "left_anti").unionByName(changes_df)
