"""Test streaming jobs with out-of-order files, multiple micro-batches and runs, and crash recovery."""

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from segmentry.functions.times import SECONDS_PER_MONTH
from segmentry.sources import versioned
from segmentry.sources.schemas import SCHEMAS
from segmentry.streaming import arrivals, orders, reviews
from tests.comparing import assert_matches_definition
from tests.shops import odd_shop

NUM_DELIVERIES = 3


class FileDeliverySimulator:
    """Write the edge-case shop dataset to Parquet, adding one file per delivery to each streamed table's directory."""

    def __init__(self, folder, *streamed_tables: str):
        self.folder = folder
        self.streamed = streamed_tables
        self.shop = odd_shop()
        # Sort by purchase time so the oldest third of the orders can arrive first, then the newest,
        # with the middle third as late-arriving data.
        self.shop.rows["shop_orders"].sort(
            key=lambda row: row["order_purchase_timestamp"] or ""
        )
        folder.mkdir()
        for table_name in SCHEMAS:
            if table_name in streamed_tables:
                (folder / f"{table_name}.parquet").mkdir()
            else:
                pq.write_table(
                    self.shop.table(table_name), folder / f"{table_name}.parquet"
                )

    def deliver(self, *part_indices: int) -> str:
        for table_name in self.streamed:
            table = self.shop.table(table_name)
            for part_index in part_indices:
                row_indices = np.array_split(np.arange(table.num_rows), NUM_DELIVERIES)[
                    part_index
                ]
                path = (
                    self.folder / f"{table_name}.parquet" / f"part-{part_index}.parquet"
                )
                pq.write_table(table.take(row_indices), path)
                os.utime(
                    path,
                    (
                        0,
                        time.time() - (NUM_DELIVERIES - part_index) * SECONDS_PER_MONTH,
                    ),
                )
        return str(self.folder)


@pytest.fixture(autouse=True)
def small_batches(monkeypatch):
    monkeypatch.setattr(arrivals, "BYTES_PER_BATCH", 1)
    monkeypatch.setattr(versioned, "FULL_COPY_EVERY", 2)


def run_with_crash_and_restart(job, simulator: FileDeliverySimulator):
    """Process the first delivery, crash after the next write but before Spark commits the batch, then restart."""
    job(simulator.deliver(0))
    original_write = versioned.AppendTable.write

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(versioned.AppendTable, "write", write_then_fail)
        job(simulator.deliver(2))
    return job(simulator.deliver(1))


def test_static_tables_are_prepared_once_per_run(spark, tmp_path, monkeypatch):
    original_order_details = orders.order_details
    calls = []
    monkeypatch.setattr(
        orders,
        "order_details",
        lambda shop: calls.append(shop) or original_order_details(shop),
    )
    input_dir = FileDeliverySimulator(tmp_path / "shop", "shop_orders").deliver(0, 1, 2)
    for _ in range(2):
        orders.stream_merged_orders(spark, input_dir, str(tmp_path / "output"))
    assert (
        len(calls) == 1
        and len(list((tmp_path / "output" / "streamed_orders").iterdir())) == 3
    )


def test_reviews_join_late_arriving_orders_across_runs(spark, tmp_path):
    simulator = FileDeliverySimulator(tmp_path / "shop", "shop_orders", "order_reviews")
    for part_indices in ((2,), (0, 1)):
        input_dir = simulator.deliver(*part_indices)
        assert_matches_definition(
            reviews.stream_order_reviews(spark, input_dir, str(tmp_path / "output")),
            "stream_order_reviews",
            input_dir,
        )
