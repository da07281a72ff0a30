"""Helpers for embedding small sets of values in queries as SQL literals or local DataFrames."""

from collections.abc import Collection, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal(value) -> str:
    """Render a number, string or nested sequence of them as a SQL literal. Floats keep full precision."""
    if value is None:
        return "CAST(NULL AS double)"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, Iterable):
        return f"array({', '.join(map(literal, value))})"
    return str(value)


def map_lookup_sql(key_expr: str | None, mapping: Mapping) -> str:
    """Build an expression that looks up ``key_expr`` in ``mapping``, or returns its only value if there is no key.

    A map literal generates the same code for any number of entries. With one branch per entry, a projection soon
    exceeds the JVM's JIT compilation size limit and runs many times slower.
    """
    if key_expr is None or not mapping:
        return literal(next(iter(mapping.values()), None))
    entries = ", ".join(
        f"{literal(key)}, {literal(value)}"
        for key, value in mapping.items()
        if key is not None
    )
    return (
        f"try_element_at(map({entries}), {key_expr})"
        if entries
        else f"if(false, {literal(mapping[None])}, NULL)"
    )


def stack(rows: Iterable[Sequence], aliases: str) -> str:
    """Build a ``stack`` generator that expands each input row into ``rows`` of SQL expressions, named ``aliases``."""
    rows = list(rows)
    return f"stack({len(rows)}, {', '.join(str(expr) for row in rows for expr in row)}) AS ({aliases})"


def is_in_sql(column: str, values: Collection) -> str:
    return f"{column} IN ({', '.join(map(literal, values))})" if values else "false"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame, such as for model parameters, that Spark can use without running tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
