"""Lossless CSV I/O that preserves quotes, backslashes, line breaks and leading or trailing whitespace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segmentry.functions.times import TIME_FORMAT
from segmentry.sources.storage import OutputFolder

# An explicit line separator stops the parser from normalizing carriage returns inside quoted values.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIME_FORMAT,
}

# A file with multiline values is read by a single task, so cap the number of rows per file.
ROWS_PER_FILE = 1_000_000
# Files up to this size are too small to justify checking whether they are splittable.
BYTES_PER_TASK = 128 * 2**20


def write_csv(output: OutputFolder, name: str, frame: DataFrame) -> str:
    """Write a DataFrame as CSV files with headers to the directory ``<name>.csv``, overwriting any previous export."""
    csv_dir = output.path(f"{name}.csv")
    frame.write.mode("overwrite").options(
        **CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(csv_dir)
    return csv_dir


def _is_splittable(spark: SparkSession, path: str, line_separator: str) -> bool:
    """Return whether at least one file is large enough to split and no line in any file ends inside quotes."""
    lines_df = spark.read.text(path, lineSep=line_separator)
    if lines_df.filter(f"_metadata.file_size > {BYTES_PER_TASK}").isEmpty():
        return False
    return lines_df.filter(
        """(length(value) - length(replace(value, '"'))) % 2 = 1"""
    ).isEmpty()


def _create_case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config that validates headers case-sensitively."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, line_separator: str = "\n"
) -> DataFrame:
    """Read CSV files with an explicit schema. Empty strings become null.

    The read fails if a header does not match the schema (case-sensitive) or a value cannot be parsed as its column's
    type. Large files are split across tasks unless a value contains a line break.
    """
    options = {
        **CSV_OPTIONS,
        "lineSep": line_separator,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    reader = (
        _create_case_sensitive_session(spark).read.schema(schema).options(**options)
    )
    return reader.csv(path, multiLine=not _is_splittable(spark, path, line_separator))
