"""Network reports: routes, traffic by country, fleet mix and codeshares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.measures import row_count, share_of_total
from airside.functions.punctuality import is_arrival, is_departure
from airside.operators.components import connected_components, relabel
from airside.operators.dimensions import AIRCRAFT_KEY, stops_with_airports
from airside.operators.lookup import Lookup, disable_broadcast
from airside.operators.snapshots import filter_movements
from airside.sources.scratch import materialise


def route_counts(flights: DataFrame) -> DataFrame:
    """Count rows per direction and route."""
    return flights.groupBy("flightDirection", "destination_route").agg(
        row_count("flight_count")
    )


def traffic_by_country(decoded_flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count distinct flights and airports per country across all stops of all flight snapshots.

    Stops are pre-aggregated by (country, flight) and by (country, airport), which spreads a
    high-volume country across tasks to avoid skew.
    """
    stops = stops_with_airports(decoded_flights, airports).dropna(
        subset=["id", "stop_code"]
    )
    pre_aggregated = stops.groupingSets(
        [("country", "id"), ("country", "stop_code")], "country", "id", "stop_code"
    ).agg(
        F.bool_or(is_arrival()).alias("arrives"),
        F.bool_or(is_departure()).alias("departs"),
    )
    return pre_aggregated.groupBy("country").agg(
        F.count("id").alias("flights"),
        F.count(F.when(F.col("arrives"), F.col("id"))).alias("arriving_flights"),
        F.count(F.when(F.col("departs"), F.col("id"))).alias("departing_flights"),
        F.count("stop_code").alias("airports"),
    )


def fleet_mix(
    latest_flights: DataFrame, airlines: DataFrame, aircraft: DataFrame
) -> DataFrame:
    """Count movements per airline and aircraft type, joining names after the aggregation."""
    return (
        filter_movements(latest_flights)
        .groupBy("airlineCode", *AIRCRAFT_KEY)
        .agg(row_count("movements"))
        .withColumn("fleet_share", share_of_total("movements", "airlineCode"))
        .join(airlines, "airlineCode", "left")
        .join(aircraft, list(AIRCRAFT_KEY), "left")
        .select(
            "airlineCode",
            *AIRCRAFT_KEY,
            "airline_name",
            F.col("longDescription").alias("aircraft_description"),
            "movements",
            "fleet_share",
        )
    )


def codeshares_by_airline(latest_flights: DataFrame) -> DataFrame:
    """How many flights each airline sells on each other airline's aircraft.

    A codeshare's carrier is the flight of its date that goes by its ``mainFlight``; of several,
    the one with the least id. Both sides are reduced per name before they are joined, so a
    carrier may have any number of codeshares.
    """
    codeshare_counts = (
        latest_flights.filter(F.col("mainFlight") != F.col("flightName"))
        .groupBy(
            "scheduleDate", "mainFlight", F.col("airlineCode").alias("selling_airline")
        )
        .agg(row_count("codeshares"))
    )
    operating = latest_flights.groupBy(
        "scheduleDate", F.col("flightName").alias("mainFlight")
    ).agg(F.min(F.struct("id", "airlineCode")).alias("carrier"))
    # An operating flight has one date and name, so it appears once per marketing airline and
    # no distinct count is needed.
    return (
        codeshare_counts.join(
            disable_broadcast(operating), ["scheduleDate", "mainFlight"], "left"
        )
        .groupBy(
            "selling_airline", F.col("carrier.airlineCode").alias("carrying_airline")
        )
        .agg(
            F.sum("codeshares").alias("codeshares"),
            F.count("carrier").alias("carrier_flights"),
        )
    )


def shared_aircraft_groups(latest_flights: DataFrame) -> DataFrame:
    """Label each flight with the lowest id and size of the group of flights sharing its aircraft.

    Groups are the connected components of a per-date graph in which nodes are flight names and
    each flight is an edge from its name to its ``mainFlight``. This keeps the graph linear in the
    number of flights; linking flights directly would need an edge for every pair sharing a name.
    """
    flights = materialise(
        latest_flights.select("id", "scheduleDate", "flightName", "mainFlight")
    )
    edges = flights.withColumnsRenamed({"flightName": "a", "mainFlight": "b"})
    components = connected_components(edges, within=["scheduleDate"])

    name = F.coalesce("flightName", "mainFlight")
    is_isolated = F.col("scheduleDate").isNull() | name.isNull()
    keyed_flights = flights.withColumns(
        {"name": name, "lone_id": F.when(is_isolated, F.col("id"))}
    )
    members = materialise(
        relabel(keyed_flights, "name", components, within=["scheduleDate"])
    )
    group_key = ["scheduleDate", "name", "lone_id"]
    groups = members.groupBy(*group_key).agg(
        F.min("id").alias("group_id"), row_count("group_size")
    )
    labelled_flights = Lookup.of(groups).attach(members, group_key, null_safe=True)
    return labelled_flights.select(
        "id", "scheduleDate", "flightName", "group_id", "group_size"
    )
