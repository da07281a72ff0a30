"""Read source tables as file streams, and run streaming queries until all available data is processed."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from segmentry.operators.joins import find_hot_keys
from segmentry.sources.schemas import get_schema_ddl
from segmentry.sources.shop import Shop
from segmentry.sources.storage import OutputFolder

# Caps the micro-batch size, which limits how much work is reprocessed after an interruption.
BYTES_PER_BATCH = 4 * 2**30


def read_table_stream(shop: Shop, table: str) -> DataFrame:
    """Read a table as a file stream with its declared schema, oldest files first."""
    # A glob pattern lets the path match either a single file or a directory of files.
    path_glob = f"{shop.folder}/{{{table}.parquet}}"
    # By default, Spark skips late-arriving files that are more than a week older than the newest file.
    options = {"maxBytesPerTrigger": BYTES_PER_BATCH, "maxFileAge": "36500d"}
    return (
        shop.spark.readStream.schema(get_schema_ddl(table))
        .options(**options)
        .parquet(path_glob)
    )


def deduplicate_stream(
    stream_df: DataFrame, static_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Keep the first row per key. Duplicates can arrive arbitrarily late, so the state store retains every key.

    Unlike batch deduplication, Spark's streaming deduplication shuffles all rows. If ``static_df``, a batch read of
    the files received so far, has hot keys, each task therefore drops exact duplicates locally before the shuffle.
    """

    def drop_local_duplicates(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    if find_hot_keys(static_df, keys) is not None:
        stream_df = stream_df.mapInArrow(drop_local_duplicates, stream_df.schema)
    return stream_df.dropDuplicates(keys)


def run_available_now(
    writer: DataStreamWriter, output: OutputFolder, name: str
) -> None:
    """Process all available data, checkpointing in the output directory so that the next run resumes from there."""
    checkpointed_writer = writer.option(
        "checkpointLocation", output.path(f"{name}_progress")
    )
    checkpointed_writer.trigger(availableNow=True).start().awaitTermination()
