"""Metrics for the four business dashboards, as one long-format table that a BI tool can filter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.measures import row_count, share_of_total
from airside.functions.punctuality import (
    CANCELLED,
    EARLY,
    LATE,
    has_status,
    is_arrival,
    is_behind_schedule,
    is_departure,
)
from airside.functions.times import valid_date
from airside.schemas import STATUS_COLUMN


def _dashboard_breakdowns() -> dict[str, dict[str, Column]]:
    """Return each dashboard's grouping expressions, keyed by breakdown name."""
    return {
        "punctuality": {
            "total": F.lit("all"),
            "status": F.col(STATUS_COLUMN),
            "weekday": F.weekday(valid_date(F.col("scheduleDate"))) + 1,
        },
        "congestion": {
            "date": F.col("scheduleDate"),
            "hour": F.col("traffic_hour"),
            "terminal": F.col("terminal"),
        },
        "carriers": {
            "airline": F.col("airline_name"),
            "aircraft": F.col("aircraft_description"),
            "service_type": F.col("serviceType"),
        },
        "destinations": {
            "country": F.col("country"),
            "airport": F.col("destination_name"),
            "border_class": F.col("IsIn_EU"),
        },
    }


def measures_by_breakdown(star_df: DataFrame) -> DataFrame:
    """Aggregate metrics by ``dashboard``, ``breakdown`` and ``member`` in one scan of ``star_df``.

    Every breakdown covers all rows, grouping missing attributes under a null member, so its
    ``traffic_share`` sums to 1. The other shares are relative to the member's own row count.
    Rows are pre-aggregated once per dashboard, and only the aggregates are exploded by breakdown.
    """
    dashboards = _dashboard_breakdowns()
    breakdowns = {
        name: expr for group in dashboards.values() for name, expr in group.items()
    }
    count_conditions = {"arrivals": is_arrival(), "departures": is_departure()}
    share_conditions = {
        "delayed_share": is_behind_schedule(),
        "late_share": has_status(LATE),
        "early_share": has_status(EARLY),
        "cancelled_share": has_status(CANCELLED),
        "visa_share": F.col("Visa_Required"),
    }
    member_structs = (
        F.struct(
            F.lit(dashboard).alias("dashboard"),
            F.lit(name).alias("breakdown"),
            F.col(name).cast("string").alias("member"),
            (F.grouping(name) == 0).alias("is_grouped"),
        )
        for dashboard, group in dashboards.items()
        for name in group
    )
    pre_aggregated = (
        star_df.withColumns(breakdowns | count_conditions | share_conditions)
        .groupingSets([list(group) for group in dashboards.values()], *breakdowns)
        .agg(
            F.array(*member_structs).alias("members"),
            row_count("rows"),
            *(
                F.count_if(name).alias(name)
                for name in count_conditions | share_conditions
            ),
            F.count("delay_minutes").alias("delays"),
            F.sum("delay_minutes").alias("delay_sum"),
            F.max("delay_minutes").alias("max_delay_min"),
            F.sum("congestion_index").alias("congestion_sum"),
        )
    )
    total_rows = F.sum("rows")
    return (
        pre_aggregated.select("*", F.inline("members"))
        .filter("is_grouped")
        .groupBy("dashboard", "breakdown", "member")
        .agg(
            total_rows.alias("flight_count"),
            *(F.sum(name).alias(name) for name in count_conditions),
            *((F.sum(name) / total_rows).alias(name) for name in share_conditions),
            F.try_divide(F.sum("delay_sum"), F.sum("delays")).alias("avg_delay_min"),
            F.max("max_delay_min").alias("max_delay_min"),
            (F.sum("congestion_sum") / total_rows).alias("avg_congestion"),
        )
        .withColumn(
            "traffic_share", share_of_total("flight_count", "dashboard", "breakdown")
        )
    )
