"""Extract the main text from web pages using per-host wrapper induction."""

import pickle
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.html_tree import parse
from airside.llm.tasks import (
    BatchIterator,
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
    sanitize_text,
)
from airside.llm.wrappers import extract_site_texts
from airside.operators.lookup import Lookup

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(pages_df: DataFrame, pages_per_wrapper: int = 32) -> DataFrame:
    """Extract each row's main text from ``html``; return ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text has one block per line, with character references decoded and whitespace collapsed.
    Each host's pages are hashed by ID and URL into groups of about ``pages_per_wrapper``, so large
    hosts do not cause skew. One wrapper is induced per group, using all of its pages.

    Null or empty pages produce empty text. Pages without a host have no template, so extraction
    relies on their markup alone. Duplicate rows are preserved but count once for wrapper induction.
    """
    with_host_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("html"),
        F.nullif(
            F.regexp_extract(F.lower(F.trim("url")), _HOST_PATTERN, 1), F.lit("")
        ).alias("host"),
    )
    num_groups = F.ceil(F.count("*") / pages_per_wrapper).alias("groups")
    large_hosts = Lookup.of(
        with_host_df.groupBy("host").agg(num_groups).filter(F.col("groups") > 1)
    )
    page_hash = F.xxhash64("page_id", "url")
    num_buckets = F.coalesce("groups", F.lit(1))
    salt = F.when(F.col("host").isNull(), page_hash).otherwise(
        F.pmod(page_hash, num_buckets)
    )
    salted_df = large_hosts.attach(with_host_df, ["host"]).select(
        "page_id", "url", F.xxhash64("host", salt).alias("group"), "html"
    )
    # Parse pages before repartitioning to avoid shuffling the raw markup.
    schema = "page_id bigint, url string, group bigint, tree binary"
    parsed_df = map_slices(salted_df, _parse_pages, schema, column="html")
    partitioned_df = parsed_df.repartition("group").sortWithinPartitions(
        "group", "page_id", "url"
    )

    def extract_partition(batches: BatchIterator) -> Iterator[Columns]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, column="tree")
        )
        for _, group in groupby(rows, itemgetter("group")):
            # A group only reaches this limit if it has rows with duplicate IDs and URLs.
            while chunk := list(islice(group, 4 * pages_per_wrapper)):
                ids, urls, compressed_trees = zip(
                    *map(itemgetter("page_id", "url", "tree"), chunk)
                )
                roots = [
                    pickle.loads(zstandard.decompress(tree))
                    for tree in compressed_trees
                ]
                yield list(ids), list(urls), extract_site_texts(roots)

    extracted_df = map_partitions(
        partitioned_df, extract_partition, "page_id bigint, url string, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def _parse_pages(batch: pa.RecordBatch) -> Columns:
    compress = zstandard.ZstdCompressor(level=1).compress
    trees = [compress(pickle.dumps(parse(html))) for html in batch["html"].to_pylist()]
    return batch["page_id"], batch["url"], batch["group"], trees
