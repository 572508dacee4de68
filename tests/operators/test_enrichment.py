from pyspark.sql.types import StructType

from airside.operators.enrichment import enrich_destinations, enrich_flights
from airside.schemas import DESTINATIONS, ENRICHED_COLUMNS, to_ddl
from tests.builders import make_dataframe, raw_flights, make_flight_record
from tests.compare import values


def test_enriches_all_columns_of_landed_flight(spark):
    flight = make_flight_record(
        lastUpdatedAt="2025-11-18T13:20:59.900+01:00",
        actualLandingTime="2025-11-18T13:12:30+01:00",
        estimatedLandingTime="2025-11-18T12:10:00Z",
        expectedTimeOnBelt="N/A",
        states=["LND", "ARR", "DEL"],
        route={"destinations": ["JFK", "LPA"], "eu": "O", "visa": True},
        prefixIATA="XA",
        prefixICAO="XAA",
        schemaVersion="4",
    )

    assert enrich_flights(raw_flights(spark, flight)).first().asDict() == {
        "id": "1",
        "lastUpdatedAt": "2025-11-18 12:20",
        "flightName": "XA0100",
        "mainFlight": "XA0100",
        "flightNumber": 100,
        "scheduleDate": "2025-11-18",
        "scheduleTime": "13:00",
        "scheduleDateTime": "2025-11-18 12:00",
        "flightDirection": "A",
        "destination_route": "JFK -> LPA -> AMS",
        "PublicFlightStates_abbrev": "ARR, LND",
        "PublicFlightStates_exp": "Arrival, Landed",
        "estimatedLandingTime": "2025-11-18 12:10",
        "actualLandingTime": "2025-11-18 12:12",
        "expectedTimeOnBelt": None,
        "terminal": 1,
        "baggageClaim": "Belt 17",
        "prefixIATA": "XA",
        "prefixICAO": "XAA",
        "airlineCode": 417,
        "serviceType": "J",
        "iataMain": "Q72",
        "iataSub": "Q7W",
        "isOperationalFlight": True,
        "schemaVersion": "4",
        "IsIn_EU": "Outside EU",
        "Visa_Required": True,
    }


def test_all_null_row_is_retained_with_default_values(spark):
    enriched = enrich_flights(raw_flights(spark, {})).first().asDict()

    assert {name: value for name, value in enriched.items() if value is not None} == {
        "destination_route": "AMS -> ",
        "PublicFlightStates_abbrev": "",
        "PublicFlightStates_exp": "",
        "IsIn_EU": "Unknown EU or Schengen status",
    }


def test_enriched_flights_match_declared_schema(spark):
    expected_schema = StructType.fromDDL(to_ddl(ENRICHED_COLUMNS))

    assert (
        enrich_flights(raw_flights(spark)).schema.simpleString()
        == expected_schema.simpleString()
    )


def test_destinations_are_cleaned_without_deduplication(spark):
    row = (" Surinam", "pbm ", "{'dutch': ' Paramaribo ', 'english': ''}")

    enriched_df = enrich_destinations(
        make_dataframe(spark, [row, row], DESTINATIONS.raw_schema)
    )

    assert values(enriched_df) == [("Suriname", "PBM", "Paramaribo", "")] * 2
