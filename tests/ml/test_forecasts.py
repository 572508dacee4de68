import math
from datetime import timedelta

import pandas as pd
import pytest

from airside.ml.features import LABEL
from airside.ml.forecasts import predict_delay_minutes, weekly_backtest
from airside.operators.snapshots import current_flights
from airside.queries.models import arrival_delay_regression, delay_model_backtest
from airside.queries.sql import build_statement
from tests.builders import raw_flights, make_flight_record
from tests.compare import run_sql, values
from tests.ml.brute_force import area_under_roc


def load_landed_arrivals(data_dir):
    flights_pdf = run_sql(build_statement("latest_sightings"), data_dir).to_pandas()
    landed_pdf = flights_pdf[
        (flights_pdf.flightDirection == "A") & ~flights_pdf.is_cancelled
    ].dropna(subset=["flight_date", "actualLandingTime", "delay_minutes"])
    week_starts = [day - timedelta(day.weekday()) for day in landed_pdf.flight_date]
    return landed_pdf.assign(
        week=week_starts, hour=landed_pdf.scheduleDateTime.str[11:13]
    ).set_index("id")


@pytest.fixture(scope="module")
def arrivals(large_data):
    return load_landed_arrivals(large_data)


def make_four_weeks_of_flights(spark, delay_by_week):
    """Build one flight per day, starting on a Monday. The fourth week uses an unseen airline."""
    flights = [
        make_flight_record(
            f"{week}-{day}",
            day=7 * week + day - 1,
            delay=delay * (day % 2),
            airlineCode=9 if week == 3 else None if day == 0 else day % 2,
        )
        for week, delay in enumerate(delay_by_week)
        for day in range(7)
    ]
    return current_flights(raw_flights(spark, *flights))


def test_backtest_auc_is_at_least_hourly_baseline_auc(spark, large_data, arrivals):
    def predict_hourly_baseline(week):
        delay_rates = arrivals[arrivals.week < week].groupby("hour").is_behind.mean()
        return arrivals[arrivals.week == week].hour.map(delay_rates).fillna(0.5)

    baseline = pd.concat(map(predict_hourly_baseline, sorted(set(arrivals.week))[1:]))

    scored_pdf = (
        delay_model_backtest(spark, large_data).toArrow().to_pandas().set_index("id")
    )

    assert sorted(scored_pdf.index) == sorted(baseline.index)
    assert (scored_pdf[LABEL] == arrivals.is_behind[scored_pdf.index]).all()
    assert area_under_roc(scored_pdf[LABEL], scored_pdf.probability) >= area_under_roc(
        scored_pdf[LABEL], baseline[scored_pdf.index]
    )


def test_changing_delays_affects_only_later_weeks_in_backtest(spark):
    before, after = (
        dict(
            values(
                weekly_backtest(make_four_weeks_of_flights(spark, delays)),
                "id",
                "probability",
            )
        )
        for delays in ([10, 10, 10, 10], [10, 10, -10, 10])
    )

    assert {flight_id[0] for flight_id in before} == {"1", "2", "3"}
    assert {
        flight_id[0] for flight_id in before if before[flight_id] != after[flight_id]
    } == {"3"}


def test_regression_mae_beats_training_mean_baseline(spark, large_data, arrivals):
    is_recent = arrivals.flight_date > arrivals.flight_date.max() - timedelta(14)
    training_mean = arrivals.delay_minutes[~is_recent].mean()

    test_pdf = arrival_delay_regression(spark, large_data).toArrow().to_pandas()

    assert sorted(test_pdf.id) == sorted(arrivals.index[is_recent])
    mae = (test_pdf.predicted_minutes - test_pdf.delay_minutes).abs().mean()
    assert mae < (training_mean - test_pdf.delay_minutes).abs().mean()


def test_holdout_delays_do_not_leak_into_predictions(spark):
    before, after = (
        dict(
            values(
                predict_delay_minutes(make_four_weeks_of_flights(spark, delays)),
                "id",
                "predicted_minutes",
            )
        )
        for delays in ([10, 30, 10, 10], [10, 30, 500, -10])
    )

    assert {flight_id[0] for flight_id in before} == {"2", "3"}
    assert after == pytest.approx(before)


def test_predicts_zero_delay_without_training_data(spark):
    predictions_df = predict_delay_minutes(make_four_weeks_of_flights(spark, [10, 30]))

    assert values(predictions_df, "predicted_minutes") == [0.0] * 14


def test_forecasts_are_finite_on_edge_case_data(spark, odd_data):
    arrivals_pdf = load_landed_arrivals(odd_data)

    probabilities = values(delay_model_backtest(spark, odd_data), "probability")
    predicted_minutes = values(
        arrival_delay_regression(spark, odd_data), "predicted_minutes"
    )

    assert len(probabilities) == (arrivals_pdf.week > arrivals_pdf.week.min()).sum()
    assert all(0 < probability < 1 for probability in probabilities)
    assert predicted_minutes and all(map(math.isfinite, predicted_minutes))
