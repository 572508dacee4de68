"""Arrival delay forecasts that use only schedule features and historical data."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.punctuality import is_arrival
from airside.functions.times import as_minute, valid_date, week_start
from airside.ml.features import (
    LABEL,
    WEIGHT,
    get_labelled_examples,
    unpivot_categories,
    with_category_stat,
)
from airside.operators.lookup import Lookup
from airside.schemas import OUTCOME_COLUMNS
from airside.sources.scratch import materialise

# Per feature, the number of flights at which a value's own delay rate gets the same weight as
# the overall rate. The hour is the strongest predictor, so it is smoothed the least.
SMOOTHING_WEIGHTS = {
    "scheduled_hour": 10,
    "airlineCode": 100,
    "terminal": 200,
    "serviceType": 200,
}

REGRESSION_FEATURES = (*SMOOTHING_WEIGHTS, "weekday", "iataMain")

# Columns that the forecasts read from the current flights.
COLUMNS = (
    *(
        "scheduleDate",
        "scheduleDateTime",
        "airlineCode",
        "terminal",
        "serviceType",
        "iataMain",
    ),
    *("actualLandingTime", *OUTCOME_COLUMNS),
)


def landed_arrivals(current_flights: DataFrame) -> DataFrame:
    """Return arrivals with a known actual delay, along with their label and schedule features."""
    date = valid_date(F.col("scheduleDate"))
    has_landed = (
        is_arrival() & F.col("actualLandingTime").isNotNull() & date.isNotNull()
    )
    return get_labelled_examples(current_flights.filter(has_landed)).select(
        "id",
        "scheduleDate",
        "delay_minutes",
        LABEL,
        date.alias("flight_date"),
        week_start(date).alias("week_start"),
        F.weekday(date).alias("weekday"),
        F.hour(as_minute(F.col("scheduleDateTime"))).alias("scheduled_hour"),
        "airlineCode",
        "terminal",
        "serviceType",
        "iataMain",
    )


def weekly_backtest(current_flights: DataFrame) -> DataFrame:
    """Predict the delay probability of each arrival after the first week, using prior weeks only.

    The model is naive Bayes: the overall log odds, adjusted by each feature value's delay rate. It
    needs only counts, so cumulative sums train the models for all weeks in one pass.
    """
    arrivals = materialise(landed_arrivals(current_flights))
    features = tuple(SMOOTHING_WEIGHTS)
    log_odds_lookup = Lookup.of(_log_odds_from_prior_weeks(arrivals, features))
    for feature in features:
        arrivals = with_category_stat(
            arrivals,
            log_odds_lookup,
            feature,
            "log_odds",
            f"{feature}_log_odds",
            "week_start",
        )
    log_odds = sum(F.col(f"{feature}_log_odds") for feature in features)
    probability = 1 / (1 + F.exp(-log_odds))
    scored = arrivals.select(
        "id", "week_start", LABEL, probability.alias("probability")
    )
    return scored.filter(F.col("probability").isNotNull())


def _log_odds_from_prior_weeks(
    arrivals: DataFrame, features: tuple[str, ...]
) -> DataFrame:
    """Compute each feature value's log-odds contribution for every week after the first."""
    weekly_counts = (
        unpivot_categories(arrivals, features, "week_start", LABEL)
        .groupBy("category", "value", "week_start")
        .agg(F.count("*").alias("flights"), F.sum(LABEL).alias("delayed"))
    )

    def sum_prior_weeks(column: str, *keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(F.unix_date("week_start"))
        return F.zeroifnull(
            F.sum(column).over(window.rangeBetween(Window.unboundedPreceding, -1))
        )

    def logit(rate: Column) -> Column:
        return F.log(rate / (1 - rate))

    smoothing = F.coalesce(
        *(F.when(F.col("category") == f, SMOOTHING_WEIGHTS[f]) for f in features)
    )
    base_rate = (sum_prior_weeks("delayed", "category") + 1) / (
        sum_prior_weeks("flights", "category") + 2
    )
    smoothed_rate = (
        sum_prior_weeks("delayed", "category", "value") + smoothing * base_rate
    ) / (sum_prior_weeks("flights", "category", "value") + smoothing)
    # Split the base log odds evenly across features, so contributions sum to a flight's log odds.
    contribution = (
        logit(smoothed_rate) - logit(base_rate) + logit(base_rate) / len(features)
    )
    return (
        weekly_counts.withColumns(
            {
                "log_odds": contribution,
                "history": sum_prior_weeks("flights", "category"),
            }
        )
        .filter(F.col("history") > 0)
        .select("category", "value", "week_start", "log_odds")
    )


def predict_delay_minutes(current_flights: DataFrame, test_days: int = 14) -> DataFrame:
    """Predict arrival delays for the last ``test_days`` days, training on earlier arrivals.

    The model is a ridge regression on hashed schedule features. Delays have a long tail that
    would bias predictions upwards, so training delays are clipped to the 5th and 95th percentiles.
    """
    arrivals = materialise(landed_arrivals(current_flights))
    last_day = arrivals.agg(F.unix_date(F.max("flight_date"))).first()[0] or 0
    is_recent = F.unix_date("flight_date") > last_day - test_days
    train = arrivals.filter(~is_recent)
    test = arrivals.filter(is_recent)

    train_count, clip_bounds = train.agg(
        F.count("*"), F.percentile("delay_minutes", [0.05, 0.95])
    ).first()
    if train_count:
        low, high = map(F.lit, clip_bounds)
        target = F.least(F.greatest("delay_minutes", low), high)
        weighted_examples = train.groupBy(*REGRESSION_FEATURES).agg(
            F.avg(target).alias("label"), F.count("*").alias(WEIGHT)
        )
        predictions = (
            _ridge_regression(train_count)
            .fit(materialise(weighted_examples))
            .transform(test)
        )
    else:
        predictions = test.withColumn("prediction", F.lit(0.0))
    return predictions.select(
        "id",
        "scheduleDate",
        "delay_minutes",
        F.col("prediction").alias("predicted_minutes"),
    )


def _ridge_regression(train_count: int) -> Pipeline:
    features = list(REGRESSION_FEATURES)
    hasher = FeatureHasher(
        inputCols=features,
        categoricalCols=features,
        numFeatures=2**14,
        outputCol="features",
    )
    # Without standardisation and scaled by the training row count, the penalty shrinks the
    # coefficients of rare values while barely affecting frequent ones.
    regression = LinearRegression(
        weightCol=WEIGHT,
        regParam=400 / train_count,
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression])
