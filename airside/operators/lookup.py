"""Join a lookup table with unique keys to a large, possibly skewed fact table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from airside.sources.scratch import materialise

BROADCAST_SETTING = "spark.airside.broadcastBytes"
BROADCAST_BYTES = 64 * 1024 * 1024

ROWS_PER_SALT_SETTING = "spark.airside.rowsPerSalt"
ROWS_PER_SALT = 1_000_000

# Only the most frequent keys are salted. Any other key has less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def max_rows_per_task(df: DataFrame) -> int:
    """Return the configured maximum number of rows per key that one task should process."""
    return int(df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(ROWS_PER_SALT)))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a join side that grows with flight volume.

    Spark estimates sizes from compressed files, which badly underestimates such repetitive data.
    """
    return df.hint("merge")


@dataclass(frozen=True)
class Lookup:
    """A materialised table of known size, to be left-joined to fact rows.

    Up to ``spark.airside.broadcastBytes`` it is broadcast and the facts are not shuffled.
    Above that, both sides are shuffled and each hot key is salted across as many tasks as needed.
    """

    rows: DataFrame
    size_in_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialise a DataFrame of scalar and numeric array columns and estimate its size."""
        return cls.of_stored(materialise(df))

    @classmethod
    def of_stored(cls, df: DataFrame) -> "Lookup":
        """Wrap already materialised, immutable data and estimate its size."""
        return cls(df, df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0)

    def narrowed(self, select: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Return a subset of this lookup, reusing the original size as a safe upper bound."""
        return replace(self, rows=select(self.rows))

    def attach(
        self, facts: DataFrame, on: Sequence[str], null_safe: bool = False
    ) -> DataFrame:
        """Left-join this table's non-key columns to ``facts``; unmatched rows get nulls.

        Null keys match each other only when ``null_safe`` is set.
        """
        if self.fits_broadcast():
            return _left_join(facts, F.broadcast(self.rows), on, null_safe)
        return _salted_left_join(facts, self.rows, on, null_safe)

    def join_side(self) -> DataFrame:
        """Return the rows for a join whose other side has unique keys, broadcast if they fit."""
        return (
            F.broadcast(self.rows)
            if self.fits_broadcast()
            else disable_broadcast(self.rows)
        )

    def fits_broadcast(self) -> bool:
        threshold = self.rows.sparkSession.conf.get(
            BROADCAST_SETTING, str(BROADCAST_BYTES)
        )
        return self.size_in_bytes <= int(threshold)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes per value, plus overhead and string data."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    array_words = sum(F.zeroifnull(F.array_size(name)) + 2 for name in array_columns)
    total_words = len(df.columns) + len(string_columns) + 4 + array_words
    return (
        F.octet_length(F.concat_ws("", *string_columns)).cast("bigint")
        + 8 * total_words
    )


def _left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], null_safe: bool
) -> DataFrame:
    renames = {key: f"_right_{key}" for key in on}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if null_safe
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in renames.items()
    ]
    return left.join(right.withColumnsRenamed(renames), conditions, "left").drop(
        *renames.values()
    )


def _salted_left_join(
    facts: DataFrame, lookup_df: DataFrame, on: Sequence[str], null_safe: bool
) -> DataFrame:
    hot_keys = materialise(
        facts.groupBy(*on)
        .agg(
            F.ceil(F.count("*") / max_rows_per_task(facts)).cast("int").alias("_salts")
        )
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = _left_join(df, F.broadcast(hot_keys), on, null_safe=True)
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    # Salting by input partition also spreads out duplicate rows, and unlike a random salt it
    # is deterministic across task retries.
    salted_facts = add_salt(facts, F.spark_partition_id() % num_salts)
    replicated_lookup = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _left_join(
        salted_facts, disable_broadcast(replicated_lookup), [*on, "_salt"], null_safe
    ).drop("_salt")
