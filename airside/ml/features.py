"""Labels, features and train/test splits for the delay classifier."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.punctuality import is_behind_schedule, has_valid_delay
from airside.operators.filters import filter_without_pushdown
from airside.operators.lookup import Lookup
from airside.operators.ordered import find_hot_keys
from airside.sources.scratch import stored_meanwhile

# Classifier inputs: four load metrics and four categorical columns encoded by frequency rank.
LOAD_COLUMNS = (
    "traffic_hour",
    "no_flights_in_airport",
    "no_flights_in_terminal",
    "congestion_index",
)
CATEGORICAL_COLUMNS = ("airlineCode", "flightDirection", "terminal", "serviceType")
INPUT_COLUMNS = (*LOAD_COLUMNS, *CATEGORICAL_COLUMNS)
CATEGORY_INDEX_COLUMNS = tuple(f"{category}_idx" for category in CATEGORICAL_COLUMNS)
FEATURE_COLUMNS = (*LOAD_COLUMNS, *CATEGORY_INDEX_COLUMNS)

LABEL = "is_delayed"
WEIGHT = "weight"

TRAIN = "train"
TEST = "test"
EXCLUDED = "excluded"
TEST_SHARE = 0.2
SEED = 42
_HASH_BUCKETS = 1_000_000

# The split is stored as a bitmap (one bit per row) for each block of consecutive rows in a file.
_WORD_BITS, _BLOCK_WORDS = 64, 64


def with_label(flights: DataFrame) -> DataFrame:
    """Add ``is_delayed``: 1 for a flight that is behind schedule, else 0."""
    return flights.withColumn(LABEL, is_behind_schedule().cast("double"))


def get_labelled_examples(flights: DataFrame) -> DataFrame:
    """Filter to flights with a valid delay and add the label."""
    return with_label(filter_without_pushdown(flights, has_valid_delay()))


def with_random_split(
    flights: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a row-level split as ``split_name``; rows without a valid delay are marked excluded.

    The split depends on the seed, a row's content and its index among its exact duplicates, so it
    is independent of storage layout. ``flights`` must be read from Parquet files: only each row's
    hash and file position are shuffled, and the result is joined back by position as a bitmap.
    """
    positioned = flights.withColumns(_row_position_columns())
    hashes = positioned.select(
        _content_hash(flights, seed).alias("_lot"), *_row_position_columns()
    )
    with stored_meanwhile(hashes) as stored_hashes:
        holdout_bitmap = Lookup.of(_build_holdout_bitmap(stored_hashes, test_fraction))
    is_test = F.getbit(F.get("_held_out", F.col("_word")), F.col("_bit")) == 1
    split_name = (
        F.when(~has_valid_delay(), EXCLUDED).when(is_test, TEST).otherwise(TRAIN)
    )
    split_df = holdout_bitmap.attach(positioned, ["_block"]).withColumn(
        "split_name", split_name
    )
    return split_df.drop("_held_out", *_row_position_columns())


def _row_position_columns() -> dict[str, Column]:
    row_index = F.col("_metadata.row_index")
    word_index = F.floor(row_index / _WORD_BITS)
    return {
        "_block": F.xxhash64("_metadata.file_path", F.floor(word_index / _BLOCK_WORDS)),
        "_word": (word_index % _BLOCK_WORDS).cast("int"),
        "_bit": (row_index % _WORD_BITS).cast("int"),
    }


def _build_holdout_bitmap(hashes: DataFrame, test_fraction: float) -> DataFrame:
    """Build the ``_held_out`` bitmap for each ``_block``; words with no bits set are null."""
    duplicate_index = F.col("_copy")
    is_test = _holdout_count(duplicate_index, test_fraction) > _holdout_count(
        duplicate_index - 1, test_fraction
    )
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bit"))
    word_indices = F.sequence(F.lit(0), F.lit(_BLOCK_WORDS - 1))
    return (
        _with_duplicate_index(hashes)
        .filter(is_test)
        .repartition("_block")
        .groupBy("_block", "_word")
        .agg(F.bit_or(bit_mask).alias("bits"))
        .groupBy("_block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_word", "bits"))).alias("words")
        )
        .withColumn(
            "_held_out", F.transform(word_indices, lambda index: F.col("words")[index])
        )
        .drop("words")
    )


def _content_hash(df: DataFrame, seed: int) -> Column:
    # xxhash64 skips nulls, so also hash a null flag for each column.
    columns = sorted(df.columns)
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def _holdout_count(n: Column, test_fraction: float) -> Column:
    """Count how many of a row's first ``n`` duplicates are held out by systematic sampling."""
    offset = F.pmod("_lot", F.lit(_HASH_BUCKETS))
    return F.call_function(
        "div", offset + n * round(test_fraction * _HASH_BUCKETS), F.lit(_HASH_BUCKETS)
    )


def _with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``_copy``, a 1-based row number within each content hash (``_lot``).

    Hot keys too large for one task are numbered per block, offset by their count in earlier blocks.
    """
    prior_count = F.sum("count").over(
        Window.partitionBy("_lot").orderBy("_block")
    ) - F.col("count")
    offsets = Lookup.of(
        df.join(find_hot_keys(df, ["_lot"]).join_side(), "_lot", "left_semi")
        .groupBy("_lot", "_block")
        .count()
        .select("_lot", "_block", prior_count.alias("_earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("_lot", "_earlier").orderBy(*_row_position_columns())
    )
    return (
        offsets.attach(df, ["_lot", "_block"])
        .withColumn("_copy", F.zeroifnull("_earlier") + row_number)
        .drop("_earlier")
    )


def flight_hash(seed: int = SEED) -> Column:
    """Return a uniformly distributed hash of the flight id and seed."""
    return F.xxhash64(F.lit(seed), "id")


def split_by_flight(
    flights: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Assign each flight id to train or test, so its snapshots cannot leak across the split."""
    return (
        flights.groupBy("id")
        .agg(F.count_if(has_valid_delay()).alias("row_count"))
        .filter(F.col("row_count") > 0)
        .withColumn("split_name", _assign_split(flight_hash(seed), test_fraction))
    )


def _assign_split(hash_value: Column, test_fraction: float) -> Column:
    return F.when(
        F.pmod(hash_value, F.lit(_HASH_BUCKETS)) < test_fraction * _HASH_BUCKETS, TEST
    ).otherwise(TRAIN)


def aggregate_weighted_examples(examples: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate examples with identical inputs and label into one row, weighted by row count.

    Fitting on weighted examples gives the same model as fitting on the original rows. Their count
    scales with the calendar and catalogs, not the table size, so optimiser iterations stay cheap.
    """
    return examples.groupBy(*INPUT_COLUMNS, LABEL, *extra_keys).agg(
        F.count("*").alias(WEIGHT)
    )


def weighted_mean(value: Column) -> Column:
    """Return the mean of ``value``, weighted by each example's row count."""
    return F.sum(value * F.col(WEIGHT)) / F.sum(WEIGHT)


def log_loss(log_odds: Column) -> Column:
    """Return the weighted mean log loss, in a form that avoids overflow for large log odds."""
    neg_margin = log_odds * (1 - 2 * F.col(LABEL))
    return weighted_mean(
        F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
    )


def unpivot_categories(
    df: DataFrame, categories: tuple[str, ...], *id_columns: str
) -> DataFrame:
    """Unpivot categorical columns into rows of ``category`` name and string ``value``."""
    string_df = df.withColumns(
        {name: F.col(name).cast("string") for name in categories}
    )
    return string_df.unpivot(list(id_columns), list(categories), "category", "value")


def with_category_stat(
    df: DataFrame,
    stats: Lookup,
    category: str,
    stat_col: str,
    output_col: str,
    *extra_keys: str,
) -> DataFrame:
    """Add ``stat_col`` as ``output_col`` from a lookup keyed by category and value."""
    value = F.col("value").try_cast(df.schema[category].dataType)
    category_stats = stats.narrowed(
        lambda table: table.filter(F.col("category") == category).select(
            *extra_keys, value.alias(category), F.col(stat_col).alias(output_col)
        )
    )
    return category_stats.attach(df, [category, *extra_keys], null_safe=True)


@dataclass(frozen=True)
class CategoryRanks:
    """Frequency-rank encoding of categories: 0 is the most frequent, ties sort lexicographically.

    Null and unseen values share the rank after the last. The ranks are kept in a DataFrame, so
    there is no limit on cardinality.
    """

    table: Lookup
    value_counts: Mapping[str, int]

    @classmethod
    def learn(cls, weighted_examples: DataFrame) -> "CategoryRanks":
        frequency_window = Window.partitionBy("category").orderBy(
            F.desc(WEIGHT), "value"
        )
        rank = (F.row_number().over(frequency_window) - 1).cast("double")
        ranks = (
            unpivot_categories(weighted_examples, CATEGORICAL_COLUMNS, WEIGHT)
            .filter(F.col("value").isNotNull())
            .groupBy("category", "value")
            .agg(F.sum(WEIGHT).alias(WEIGHT))
            .select("category", "value", rank.alias("rank"))
        )
        return cls.of(Lookup.of(ranks))

    @classmethod
    def of(cls, table: Lookup) -> "CategoryRanks":
        """Build the encoding from existing rows of ``category``, ``value`` and ``rank``."""
        counts = (
            F.count_if(F.col("category") == name).alias(name)
            for name in CATEGORICAL_COLUMNS
        )
        return cls(table, table.rows.agg(*counts).first().asDict())

    def apply(self, df: DataFrame) -> DataFrame:
        """Add an ``_idx`` column for each category."""
        for category, index_col in zip(CATEGORICAL_COLUMNS, CATEGORY_INDEX_COLUMNS):
            df = with_category_stat(df, self.table, category, "rank", index_col)
        return df.fillna(
            {
                index_col: float(self.value_counts[category])
                for category, index_col in zip(
                    CATEGORICAL_COLUMNS, CATEGORY_INDEX_COLUMNS
                )
            }
        )


def build_feature_table(curated: DataFrame) -> DataFrame:
    """Return the labelled rows with their eight features, fitting category ranks on all of them."""
    examples = get_labelled_examples(curated)
    category_counts = examples.groupBy(*CATEGORICAL_COLUMNS).agg(
        F.count("*").alias(WEIGHT)
    )
    return CategoryRanks.learn(category_counts).apply(examples)
