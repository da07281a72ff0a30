"""Helpers for measuring a job's peak memory, shuffle size and intermediate tables on disk."""

import json
import tempfile
import tracemalloc
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

from segmentry.sources.storage import get_app_checkpoint_dir


def _get_checkpoint_path(spark) -> Path:
    return Path(urlparse(get_app_checkpoint_dir(spark)).path)


def list_intermediate_tables(spark) -> set[Path]:
    return {
        *_get_checkpoint_path(spark).glob("rdd-*"),
        *_get_checkpoint_path(spark).glob("scratch-*"),
    }


@contextmanager
def shuffled_bytes(spark) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle bytes written per stage, from an event log of the block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp(dir=_get_checkpoint_path(spark)))
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    shuffle_sizes, bytes_by_stage = [], Counter()
    try:
        yield shuffle_sizes
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if "Task Metrics" in event:
            bytes_by_stage[event["Stage ID"]] += event["Task Metrics"][
                "Shuffle Write Metrics"
            ]["Shuffle Bytes Written"]
    shuffle_sizes += bytes_by_stage.values()


def measure_peak_memory(func: Callable) -> tuple[object, int]:
    """Call ``func`` and return its result and its peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
