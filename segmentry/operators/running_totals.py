"""Customer totals updated incrementally with each batch of orders, without reprocessing earlier orders."""

from pyspark.sql import DataFrame

from segmentry.functions.literals import create_local_df
from segmentry.operators.aggregates import aggregate
from segmentry.operators.features import (
    FREQUENCY_WINDOW,
    aggregate_customer_totals,
    build_measure_aggregates,
)
from segmentry.operators.order_facts import get_latest_purchase_time
from segmentry.sources.schemas import CUSTOMER_KEY
from segmentry.sources.storage import OutputFolder, checkpoint
from segmentry.sources.versioned import AppendTable, ExpiringTable, KeyedTable


class RunningTotals:
    """The persisted result of ``aggregate_customer_totals`` over all batches so far.

    All totals except frequency are cumulative. For frequency, a ledger table stores the time of each counted order,
    and every batch retracts the orders that fall out of the sliding window. No row holds a list of a customer's orders.
    """

    def __init__(self, output: OutputFolder, name: str):
        self.table = KeyedTable(
            output.spark, output.path(f"{name}_totals"), CUSTOMER_KEY
        )
        self._ledger = ExpiringTable(output.spark, output.path(f"{name}_purchases"))
        self._clock = AppendTable(output.spark, output.path(f"{name}_now"))

    def add(self, facts: DataFrame, version: int) -> None:
        """Merge dated order facts into the totals as batch ``version``. Replaying a committed batch is a no-op."""
        if version in self.table.versions():
            return
        facts = checkpoint(facts)
        as_of = get_latest_purchase_time(facts)
        if version == 0:
            updated_totals = aggregate_customer_totals(facts, as_of)
        else:
            stored_totals = self.table.read(before=version)
            previous_as_of = self._clock.read_version(version - 1).first().now
            as_of = max(as_of, previous_as_of)
            expired_orders = self._ledger.read(before=version).filter(
                f"purchased >= {previous_as_of - FREQUENCY_WINDOW} AND purchased < {as_of - FREQUENCY_WINDOW}"
            )
            retractions = aggregate(
                expired_orders, [CUSTOMER_KEY], {"frequency": "-count(*)"}
            )
            updated_totals = self._combine(
                stored_totals,
                aggregate_customer_totals(facts, as_of).unionByName(retractions, True),
            )
        self._ledger.append(
            facts.select(CUSTOMER_KEY, "purchased"),
            version,
            f"purchased >= {as_of - FREQUENCY_WINDOW}",
        )
        self._clock.write(
            create_local_df(facts.sparkSession, [(as_of,)], "now bigint"), version
        )
        self.table.upsert(updated_totals, version)

    def _combine(self, stored_totals: DataFrame, increments: DataFrame) -> DataFrame:
        agg_exprs = {
            "first_purchase": "min(first_purchase)",
            "last_purchase": "max(last_purchase)",
            "n_orders": "sum(n_orders)",
            "frequency": "sum(frequency)",
            **build_measure_aggregates(stored_totals),
        }
        return aggregate(
            self.table.match(stored_totals, increments, "left_semi").unionByName(
                increments
            ),
            [CUSTOMER_KEY],
            agg_exprs,
        )
