"""Classify landed feed responses and extract their records.

A response is *accepted* if its status is below 400 and its body is a single JSON object with an
array under the endpoint's envelope key. Its *records* are the objects in that array. Malformed
responses never fail a job.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from airside.functions.nested import serialize_list, serialize_struct, parse_strict_json
from airside.schemas import ENDPOINTS, RESPONSES_SCHEMA, TEXT_MAP, Endpoint, to_ddl
from airside.sources.folders import Folder
from airside.sources.lake import MAX_FILE_AGE, FILES_PER_BATCH

# Response classifications, in evaluation order.
NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"
UNKNOWN_ENDPOINT = "unknown_endpoint"
BAD_JSON = "bad_json"
MISSING_KEY = "missing_key"
NO_DATA = "no_data"
HAS_DATA = "has_data"

# A response with an empty array is still valid.
ACCEPTED = (NO_DATA, HAS_DATA)

FIRST_ERROR_STATUS = 400

# A schema that matches any JSON object.
_OBJECT_SCHEMA = "struct<unused:string>"
_BRACE_IN_QUOTES = r'"(?:\{|\\u007[bB])'

# The columns that identify a record, and those that sort records in fetch order.
RECORD_LINEAGE_COLUMNS = ("response_id", "record_no")
FETCH_ORDER = ("fetched_at", *RECORD_LINEAGE_COLUMNS)


def read_responses(spark: SparkSession, landing: str) -> DataFrame:
    """Read a Parquet table of responses.

    If it is partitioned by ``endpoint``, ingesting one endpoint prunes the other partitions.
    """
    return spark.read.schema(RESPONSES_SCHEMA).parquet(landing)


def stream_responses(
    spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a Parquet table of responses as a stream that processes each file once."""
    reader = spark.readStream.schema(RESPONSES_SCHEMA).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.parquet(Folder(spark, landing).stream_path())


def read_page_files(spark: SparkSession, landing: str) -> DataFrame:
    """Read responses from bodies saved by a poller at ``<landing>/<endpoint>/<name>.json``.

    The response ID hashes the endpoint, file name, modification time and content, so a later poll
    that reuses a file name is a new response. The page is the number after ``page-`` in the name,
    defaulting to 0. The name is included as ``file_name``.
    """
    files_df = spark.read.text(
        landing, True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    fetched_at = F.col("_metadata.file_modification_time")
    endpoint = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
    file_name = F.col("_metadata.file_name")
    page = F.regexp_extract(file_name, r"page-(-?\d+)", 1).try_cast("int")
    return files_df.select(
        F.xxhash64(endpoint, file_name, fetched_at, "value").alias("response_id"),
        endpoint.alias("endpoint"),
        F.coalesce(page, F.lit(0)).alias("page"),
        fetched_at.alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
        file_name.alias("file_name"),
    )


def _is_http_success() -> Column:
    return F.col("http_status") < FIRST_ERROR_STATUS


def _parse_items(
    endpoint: Endpoint, item_type: str, body: Column | None = None
) -> Column:
    """Parse the body's item array; return null if it is missing or an item has the wrong type."""
    envelope_schema = f"struct<`{endpoint.envelope_key}`:array<{item_type}>>"
    return parse_strict_json(F.col("body") if body is None else body, envelope_schema)[
        endpoint.envelope_key
    ]


def _by_endpoint(
    build_expr: Callable[[Endpoint], Column], endpoints: Sequence[Endpoint]
) -> Column:
    cases = (
        F.when(F.col("endpoint") == endpoint.name, build_expr(endpoint))
        for endpoint in endpoints
    )
    return F.coalesce(*cases)


def _extract_json_objects(endpoint: Endpoint) -> Column:
    """Return each item in the body as a JSON string, with null for non-object items.

    When parsed as text, a string item loses its quotes and may look like an object. Parsing a copy
    of the body with each string's leading brace masked distinguishes the two.
    """
    body = F.col("body")
    masked_items = _parse_items(
        endpoint, "string", F.regexp_replace(body, _BRACE_IN_QUOTES, '"_')
    )

    def keep_if_object(item: Column, masked_item: Column) -> Column:
        return F.when(masked_item.startswith("{"), item)

    items = _parse_items(endpoint, "string")
    return F.when(
        body.rlike(_BRACE_IN_QUOTES), F.zip_with(items, masked_items, keep_if_object)
    ).otherwise(F.transform(items, lambda item: keep_if_object(item, item)))


def extract_json_records() -> Column:
    """Return the records in an accepted response from any endpoint as JSON strings."""
    return F.array_compact(
        F.when(_is_http_success(), _by_endpoint(_extract_json_objects, ENDPOINTS))
    )


def classify_response() -> Column:
    """Return ``HAS_DATA``, or the first matching reason why the response has no data."""

    def count_items(endpoint: Endpoint) -> Column:
        # Skipping object contents is fast; only arrays with non-object items are parsed as strings.
        return F.coalesce(
            *(
                F.array_size(_parse_items(endpoint, item_type))
                for item_type in (_OBJECT_SCHEMA, "string")
            )
        )

    return _classify_by_item_count(_by_endpoint(count_items, ENDPOINTS))


def _classify_by_item_count(item_count: Column) -> Column:
    """Classify a response given its item count, where null means no array was found."""
    is_object = parse_strict_json(F.col("body"), _OBJECT_SCHEMA).isNotNull()
    accepted_label = F.get(F.lit([NO_DATA, HAS_DATA]), (item_count > 0).cast("int"))
    return (
        F.when(F.col("http_status").isNull(), NO_ANSWER)
        .when(~_is_http_success(), HTTP_ERROR)
        .when(
            ~F.col("endpoint").isin([endpoint.name for endpoint in ENDPOINTS]),
            UNKNOWN_ENDPOINT,
        )
        .otherwise(
            F.coalesce(
                accepted_label, F.when(is_object, MISSING_KEY).otherwise(BAD_JSON)
            )
        )
    )


def _parse_typed_records(endpoint: Endpoint) -> Column:
    """Parse a successful response's items into structs, with null for non-object items.

    Most bodies match the declared schema and are parsed once. The rest fall back to
    per-record parsing, so a type mismatch nulls only the affected field.
    """
    record_type = f"struct<{to_ddl(endpoint.fields)}>"
    fallback_records = F.transform(
        _extract_json_objects(endpoint), lambda item: F.from_json(item, record_type)
    )
    return F.when(
        _is_http_success(),
        F.coalesce(_parse_items(endpoint, record_type), fallback_records),
    )


def parse_responses(responses_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse an endpoint's responses, replacing ``body`` with typed ``items`` and a ``verdict``."""
    endpoint_df = responses_df.filter(F.col("endpoint") == endpoint.name)
    parsed_df = endpoint_df.withColumn("items", _parse_typed_records(endpoint))
    return parsed_df.withColumn(
        "verdict", _classify_by_item_count(F.array_size("items"))
    ).drop("body")


def landed_records(
    responses_df: DataFrame, endpoint: Endpoint, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract the records from an endpoint's accepted responses, using its raw table schema.

    ``keep`` lists response columns to retain and may include ``record_no``, the 1-based position.
    """
    endpoint_df = responses_df.filter(F.col("endpoint") == endpoint.name)
    return extract_records(endpoint_df, _parse_typed_records(endpoint), endpoint, keep)


def extract_records(
    responses_df: DataFrame, items: Column, endpoint: Endpoint, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode the non-null parsed items into rows with the endpoint's raw table schema."""
    records_df = (
        responses_df.select("*", F.posexplode(items).alias("position", "record"))
        .filter(F.col("record").isNotNull())
        .withColumn("record_no", F.col("position") + 1)
        .select(*keep, "record.*")
    )
    return records_df.withColumns(
        {
            name: _to_stored_type(records_df.schema[name], stored_type)
            for name, stored_type in endpoint.stored_as.items()
        }
    )


def _to_stored_type(field: StructField, stored_type: str) -> Column:
    value = F.col(field.name)
    if stored_type != TEXT_MAP:
        return serialize_struct(value, field.dataType.names)
    entries = []
    for subfield in field.dataType:
        item = value[subfield.name]
        is_array = isinstance(subfield.dataType, ArrayType)
        entries += [
            F.lit(subfield.name),
            serialize_list(item) if is_array else item.cast("string"),
        ]
    return F.when(value.isNotNull(), F.create_map(*entries))
