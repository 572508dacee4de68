"""Register lake tables in the Spark catalog so SQL and BI tools can query them by name."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from airside.sources.keyed import KeyedTable
from airside.sources.lake import Table


def create_database(spark: SparkSession, name: str) -> None:
    """Create a database, given as ``database`` or ``catalog.database``, if it does not exist."""
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": name})


def register(table: Table, name: str) -> None:
    """Register a table under a qualified name, or add new columns and refresh it if it exists.

    The table is external: no data is copied, and dropping it does not delete the files.
    """
    spark, schema = table.spark, table.read().schema
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(
            name, table.folder.path, "parquet", schema, recursiveFileLookup="true"
        )
        return
    existing_columns = spark.table(name).columns
    new_fields = StructType(
        [field for field in schema if field.name not in existing_columns]
    )
    if new_fields:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({new_fields.toDDL()})",
            {"name": name},
        )
    spark.catalog.refreshTable(name)


def register_view(table: KeyedTable, name: str) -> None:
    """Create or replace a view of a keyed table's current rows under a qualified name."""
    quoted_name = ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))
    table.folder.spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_name} AS {table.select_statement()}"
    )
