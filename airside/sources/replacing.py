"""Partition overwrites that preserve existing data if the write fails.

A static overwrite clears the target folder before computing any rows. A dynamic partition overwrite
writes to a staging folder instead, and renames each partition into place once the job succeeds.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, DataFrameWriter

from airside.sources.folders import Folder

_OUTGOING = "_outgoing"


def replace_partitions(
    df: DataFrame,
    folder: Folder,
    column: str,
    values: Iterable[int],
    save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet,
) -> None:
    """Overwrite the given ``column`` partitions, leaving any with no rows in ``df`` empty."""
    partitions = [folder / f"{column}={value}" for value in values]
    for partition in filter(Folder.exists, partitions):
        (partition / _OUTGOING).create()
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    save(writer.partitionBy(column), folder.path)
    # Dynamic overwrite skips partitions with no rows, so write those explicitly as empty.
    for partition in partitions:
        if not partition.exists() or (partition / _OUTGOING).exists():
            save(df.drop(column).limit(0).write.mode("overwrite"), partition.path)
