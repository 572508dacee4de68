import math

import pytest

from airside.ml.drift import compute_input_drift
from airside.operators.curation import build_flight_snapshots
from tests.builders import raw_flights, make_flight_record
from tests.compare import values


def test_reports_drift_only_for_inputs_with_shifted_distribution(spark):
    baseline_df = raw_flights(spark, *[make_flight_record(terminal=1)] * 4)
    recent_df = raw_flights(
        spark, make_flight_record(terminal=1), *[make_flight_record(terminal=None)] * 3
    )

    drift = values(
        compute_input_drift(
            build_flight_snapshots(baseline_df), build_flight_snapshots(recent_df)
        )
    )

    # With additive smoothing of 0.5 per count, the proportions shift from (0.9, 0.1) to (0.3, 0.7).
    expected_psi = -0.6 * math.log(0.3 / 0.9) + 0.6 * math.log(0.7 / 0.1)
    assert drift == [
        ("airlineCode", 4, 4, 0, 0),
        ("flightDirection", 4, 4, 0, 0),
        ("serviceType", 4, 4, 0, 0),
        ("terminal", 4, 4, pytest.approx(expected_psi), 0.75),
        ("traffic_hour", 4, 4, 0, 0),
    ]
