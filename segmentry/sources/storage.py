"""Write results and intermediate tables to durable storage that survives executor loss."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep row groups small, even with multi-megabyte rows, to limit the size of the tasks that read them.
_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

# Per session: the number of threads using shuffle cleanup, and the original config value that the last one restores.
_cleanup_ref_counts: dict[SparkSession, tuple[int, str]] = {}
_cleanup_lock = threading.Lock()
# Paths created so far in the innermost ``intermediates_removed`` block.
_intermediate_paths: ContextVar[list[str]] = ContextVar("intermediates")


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only local sessions may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="segmentry-"))
    return sc.getCheckpointDir()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    get_app_checkpoint_dir(frame.sparkSession)
    with _eager_shuffle_cleanup(frame.sparkSession):
        # The cleanup config is read when a DataFrame is created, so create a new one with select("*").
        checkpointed_df = frame.select("*").checkpoint()
    if (tracked_paths := _intermediate_paths.get(None)) is not None:
        tracked_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints and scratch tables created in the block. They must not be read afterwards."""
    tracked_paths = []
    token = _intermediate_paths.set(tracked_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in tracked_paths:
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def checkpoint_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``build_fn``, then delete the intermediate checkpoints and scratch tables it created."""
    outer_context = copy_context()
    with intermediates_removed(spark):
        return outer_context.run(checkpoint, build_fn())


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_complete_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories that contain a ``_SUCCESS`` marker."""
    file_system, marker_glob = _resolve_hadoop_path(spark, f"{path}/*/_SUCCESS")
    return sorted(
        status.getPath().getParent().getName()
        for status in file_system.globStatus(marker_glob) or []
    )


class OutputFolder:
    """A directory of named Parquet tables. Defaults to a new directory under the checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = (
            str(path)
            if path
            else f"{get_app_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def holds(self, name: str) -> bool:
        return is_write_complete(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, frame: DataFrame) -> DataFrame:
        """Write a table, overwriting any existing one with that name, and return it read back from storage."""
        with _eager_shuffle_cleanup(self.spark):
            frame.write.mode("overwrite").parquet(self.path(name))
        log.info("Wrote %s", self.path(name))
        return self.spark.read.schema(frame.schema).parquet(self.path(name))

    def write_partitions(
        self, name: str, frame: DataFrame, partition_column: str
    ) -> DataFrame:
        """Overwrite only the partitions present in the DataFrame, and return the full table."""
        writer = frame.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(partition_column).parquet(self.path(name))
        log.info("Wrote %s", self.path(name))
        return (
            self.spark.read.schema(frame.schema)
            .parquet(self.path(name))
            .selectExpr(*frame.columns)
        )


def materialize_to_parquet(frame: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to Parquet and reading it back.

    A checkpoint inherits the size estimate of the plan it replaces, and in iterative joins these estimates
    grow without bound. Reading from Parquet resets the estimate to the actual size.
    """
    path = f"{get_app_checkpoint_dir(frame.sparkSession)}/scratch-{uuid.uuid4().hex}"
    with _eager_shuffle_cleanup(frame.sparkSession):
        frame.write.parquet(path)
    _intermediate_paths.get([]).append(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files as soon as it finishes, instead of waiting for garbage collection."""
    with _cleanup_lock:
        ref_count, original_value = _cleanup_ref_counts.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        _cleanup_ref_counts[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            ref_count, original_value = _cleanup_ref_counts.pop(spark)
            if ref_count > 1:
                _cleanup_ref_counts[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


class Workspace:
    """Manages an operator's intermediate tables, each in a new directory under the checkpoint directory.

    Tables created by ``store`` are deleted when the ``with`` block exits. Tables created by ``keep`` are retained,
    because the operator's result depends on them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._stored: list[tuple[DataFrame, str]] = []
        self._table_names: list[str] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        for table_name in self._table_names:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        self.release(*(df for df, _ in self._stored))

    def _write(self, frame: DataFrame) -> tuple[DataFrame, str]:
        path = f"{get_app_checkpoint_dir(self._spark)}/scratch-{uuid.uuid4().hex}"
        with _eager_shuffle_cleanup(self._spark):
            frame.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
        return self._spark.read.schema(frame.schema).parquet(path), path

    def keep(self, frame: DataFrame) -> DataFrame:
        materialized_df, path = self._write(frame)
        _intermediate_paths.get([]).append(path)
        return materialized_df

    def store(self, frame: DataFrame) -> DataFrame:
        self._stored.append(self._write(frame))
        return self._stored[-1][0]

    def store_bucketed(
        self, chunks: Sequence[DataFrame], join_key: str, n_buckets: int
    ) -> DataFrame:
        """Like ``store``, but bucket the table by ``join_key`` so that repeated joins on that key do not shuffle it.

        Chunks are written sequentially, so only one chunk's shuffle files are on disk at a time.
        """
        suffix = uuid.uuid4().hex
        table_name = f"spark_catalog.default.scratch_{suffix}"
        path = f"{get_app_checkpoint_dir(self._spark)}/scratch-{suffix}"
        self._table_names.append(table_name)
        for chunk_df in chunks:
            with _eager_shuffle_cleanup(self._spark):
                writer = chunk_df.write.bucketBy(n_buckets, join_key)
                writer.saveAsTable(
                    table_name,
                    format="parquet",
                    mode="append",
                    path=path,
                    **_SCRATCH_WRITE_OPTIONS,
                )
        self._stored.append((self._spark.table(table_name), path))
        return self._stored[-1][0]

    def release(self, *dfs: DataFrame) -> None:
        """Delete tables returned by ``store`` without waiting for the block to exit. Other DataFrames are ignored."""
        released_ids = {id(df) for df in dfs}
        for df, path in self._stored:
            if id(df) in released_ids:
                file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
                file_system.delete(hadoop_path, True)
        self._stored = [
            (df, path) for df, path in self._stored if id(df) not in released_ids
        ]
