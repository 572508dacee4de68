import random

import numpy as np
from pyspark.sql import functions as F

from airside.operators.percentiles import cumulative_histogram, percentile
from tests.builders import make_dataframe
from tests.compare import values

PERCENTS = (1, 50, 90, 100)


def test_computes_exact_discrete_percentiles_per_group_ignoring_nulls(spark):
    rng = random.Random(5)
    groups = {
        size: [rng.randrange(-20, 40) for _ in range(size)] for size in (1, 2, 10, 333)
    }
    rows = [(key, value) for key, group in groups.items() for value in (*group, None)]
    df = make_dataframe(spark, [*rows, (0, None)], "key int, minutes int")

    histogram_df = cumulative_histogram(df, ["key"], F.col("minutes"))
    percentiles_df = histogram_df.groupBy("key").agg(
        *(percentile(p).alias(f"p{p}") for p in PERCENTS)
    )

    assert values(percentiles_df) == [(0, None, None, None, None)] + [
        (key, *np.percentile(group, PERCENTS, method="inverted_cdf"))
        for key, group in groups.items()
    ]
