"""Read and write reports as spreadsheet-compatible UTF-8 CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"

_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    # If unset, the reader defaults to U+0000 and strips that character from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def select_with_labels(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Select the columns in `labels`, in order, aliased to their display labels."""
    return df.select(*(F.col(column).alias(label) for column, label in labels.items()))


def write_report(
    df: DataFrame, folder: str, labels: Mapping[str, str], null_value: str = ""
) -> None:
    """Write a report to a new folder as one CSV file per partition, each with a header.

    Sorting the files by name preserves row order. An empty report produces a single header-only
    file. Array columns are serialized as JSON.
    """
    json_columns = {
        name: F.to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    select_with_labels(df.withColumns(json_columns), labels).write.options(
        **_CSV_DIALECT, nullValue=null_value
    ).csv(folder)


def read_report(
    spark: SparkSession, folder: str, labels: Mapping[str, str]
) -> DataFrame:
    """Read a report with all columns as strings. Nulls appear as the placeholder they were written with."""
    schema = ", ".join(f"`{column}` string" for column in labels)
    return (
        spark.read.options(**_CSV_DIALECT, multiLine=True, mode="FAILFAST")
        .schema(schema)
        .csv(folder)
        .fillna("")
    )
