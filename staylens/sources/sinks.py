"""Writers for the job outputs and their exact read-back.

Each writer replaces its whole target folder (Spark's overwrite mode) and
returns nothing; the matching reader returns the rows with the types written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# CSV settings that round-trip any text: keep outer spaces, quote with '"' and
# escape a quote by doubling it, UTF-8, no header line.
REPORT_CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "lineSep": "\n",
}

# NULL is written as an unquoted empty field and empty text as a quoted one
# (""). On reading, the reader's NULL marker is set to a NUL character, which
# an unquoted empty field maps to, so only unquoted empties become NULL and a
# quoted empty reads back as empty text.
_WRITE_ONLY = {"nullValue": "", "emptyValue": '""'}
_READ_ONLY = {"nullValue": "\u0000", "emptyValue": ""}


def write_by_year(df: DataFrame, path: str, year_col: str = "year") -> None:
    """Overwrite ``path`` with Parquet partitioned by ``year_col``, one folder per value.

    Rows are rebalanced by year first, so each task writes few partition
    folders and files come out evenly sized.
    """
    (
        df.hint("rebalance", year_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(year_col)
        .parquet(path)
    )


def read_by_year(spark: SparkSession, path: str, schema: StructType, year_col: str = "year") -> DataFrame:
    """Read a year-partitioned folder back with the year typed as text.

    Without a schema Spark infers ``year`` as an integer unless a folder such
    as ``year=Unknown`` exists; the explicit schema keeps it text either way.
    """
    fields = [f for f in schema.fields if f.name != year_col] + [StructField(year_col, StringType())]
    return spark.read.schema(StructType(fields)).option("basePath", path).parquet(path)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headerless CSV in the frame's column order."""
    writer = df.write.mode("overwrite")
    for k, v in {**REPORT_CSV_OPTIONS, **_WRITE_ONLY}.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by :func:`write_report_csv` with its column types."""
    reader = spark.read.schema(schema)
    for k, v in {**REPORT_CSV_OPTIONS, **_READ_ONLY}.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
    """Write a side table (such as quarantined rows) as Parquet."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
