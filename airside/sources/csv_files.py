"""Spreadsheet-compatible CSV exports that round-trip losslessly.

Nulls are written as empty fields and empty strings as ``""``. Embedded quotes are doubled.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airside.sources.folders import Folder
from airside.sources.lake import LOAD_COLUMN
from airside.sources.replacing import replace_partitions

# Stays below the row limit of common spreadsheets. It also caps the size of each read
# task, because multiline CSV files are not splittable.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Overwrite the CSV export in ``folder``, preserving the previous export on failure."""

    def save(writer: DataFrameWriter, path: str) -> None:
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)

    load_df = df.withColumn(LOAD_COLUMN, F.lit(0))
    replace_partitions(load_df, Folder(df.sparkSession, folder), LOAD_COLUMN, [0], save)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing on any file that does not match the schema."""
    # Spark reads an unquoted empty field as nullValue. The default, an empty string, would
    # also turn quoted empty fields into nulls; a random sentinel matches no stored value.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        nullValue=uuid4().hex,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(f"{folder}/{LOAD_COLUMN}=0")
