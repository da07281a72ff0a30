"""Access to the shop's source tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators.joins import prefilter_by_keys
from segmentry.sources.schemas import SCHEMAS, get_schema_ddl
from segmentry.sources.storage import materialize_to_parquet

# Join key between each table and shop_orders.
_ORDER_JOIN_KEYS = {
    "shop_customers": "customer_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "order_id",
}


class SchemaMismatchError(ValueError):
    """Raised when a source table does not match its declared schema."""


@dataclass(frozen=True)
class Shop:
    """Reader for the source tables in one directory. Tables are opened lazily."""

    spark: SparkSession
    folder: str
    stand_ins: Mapping[str, DataFrame] = field(default_factory=dict)

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema, or return its override from ``stand_ins``."""
        if table_name in self.stand_ins:
            return self.stand_ins[table_name]
        return self.spark.read.schema(get_schema_ddl(table_name)).parquet(
            self.path(table_name)
        )

    def as_stored(self, table_name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(table_name))

    def limited_to(self, orders_df: DataFrame) -> "Shop":
        """Return a ``Shop`` restricted to a subset of ``shop_orders``, such as a batch of new orders.

        Related tables are filtered on read with ``prefilter_by_keys``, so a small batch does not shuffle them in full.
        """
        # Materialize the batch so that its source is read only once.
        orders_df = materialize_to_parquet(orders_df)
        filtered_tables = {
            name: prefilter_by_keys(self.table(name), orders_df, join_key)
            for name, join_key in _ORDER_JOIN_KEYS.items()
        }
        return replace(
            self,
            stand_ins={**self.stand_ins, **filtered_tables, "shop_orders": orders_df},
        )

    def check_schemas(self, table_names: Iterable[str]) -> None:
        """Raise on missing columns or type mismatches. A missing column would otherwise be read as all nulls."""
        errors = []
        for table_name in table_names:
            actual_types = dict(self.as_stored(table_name).dtypes)
            errors += [
                f"{table_name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
                for column, expected_type in SCHEMAS[table_name].items()
                if actual_types.get(column) != expected_type
            ]
        if errors:
            raise SchemaMismatchError("; ".join(errors))
