"""Near-duplicate detection using circulant MinHash LSH and exact Jaccard verification.

The algorithm avoids enumerating all pairs in a bucket, without losing any candidates:

1. Deduplicate documents with identical shingle sets.
2. Verify the members of each LSH bucket against its pivot, the member with the most collisions.
   This connects a near-duplicate group of any size into a star cluster at linear cost.
3. A bucket is resolved if its non-pivot members all belong to one cluster. For the other buckets,
   generate cross-cluster pairs with lossless prefix and parity filters, then verify them.

Hot buckets and shingles are only aggregated, or joined in a way that lets adaptive query execution
(AQE) split skewed partitions.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airside.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    row_indices,
    run_offsets,
)
from airside.llm.minhash import CirculantMinHash
from airside.llm.tables import prepare_id_filter, materialize
from airside.llm.tasks import Columns, map_slices, select_id_and_text
from airside.llm.words import Words
from airside.operators.components import connected_components

_PARITY_WORDS = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their word shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
        shingles, offsets = Words.lower_cased(texts).shingles(self.shingle_words)
        sorted_shingles = (
            np.sort(shingles[start:end]) for start, end in pairwise(offsets)
        )
        return [hashes[run_offsets(hashes)[:-1]] for hashes in sorted_shingles]


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Each connected component is identified by its minimum document id, and that document is kept.
    A text shorter than the shingle size forms a single shingle. Null or blank texts never match.
    Rows with a null id never match and are always kept. Rows that share an id are treated as one
    document with the matches of all their texts.
    """
    texts = select_id_and_text(documents)
    sketches = materialize(_compute_sketches(texts, similarity))
    unique_sketches = materialize(
        sketches.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    )
    labels = materialize(
        connected_components(_find_verified_edges(texts, unique_sketches, similarity))
    )
    min_ids = materialize(labels.groupBy("component").agg(F.min("node").alias("least")))
    components = (
        unique_sketches.select("set_id", F.col("doc_id").alias("node"))
        .join(labels.join(min_ids, "component"), "node", "left")
        .select("set_id", F.coalesce("least", "node").alias("reached"))
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("reached", "doc_id"))
    return sketches.join(components, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all their columns.

    Kept rows that share an id are deduplicated to the one whose text sorts last.
    """
    duplicate_ids = materialize(
        find_near_duplicate_groups(documents, similarity)
        .groupBy("doc_id")
        .agg(F.every("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
    )
    unique_id_df = documents.join(prepare_id_filter(duplicate_ids), "doc_id", "anti")
    repeated_id_df = documents.join(
        prepare_id_filter(duplicate_ids.filter("kept")), "doc_id", "semi"
    )
    max_text_row = F.max_by(F.struct(repeated_id_df["*"]), F.struct("text")).alias(
        "row"
    )
    deduplicated_df = repeated_id_df.groupBy("doc_id").agg(max_text_row).select("row.*")
    return documents.limit(0).unionByName(unique_id_df).unionByName(deduplicated_df)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    minhash = CirculantMinHash.for_similarity(similarity.percent / 100)

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = similarity.shingle_sets(batch["text"])
        band_keys = minhash.band_keys(
            np.stack([minhash.signature(shingles) for shingles in sets])
        )
        return (
            batch["doc_id"],
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            to_list_array(band_keys.ravel(), np.arange(len(sets) + 1) * minhash.bands),
        )

    schema = "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>"
    return map_slices(texts, sketch_batch, schema)


def _find_verified_edges(
    texts: DataFrame, unique_sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges ``(a, b)`` to preserve the full graph's connected components."""
    members = _bucket_members(unique_sketches)
    candidates = texts.join(
        prepare_id_filter(members.select("doc_id").distinct()), "doc_id", "semi"
    )
    sets = materialize(_build_shingle_sets(candidates, similarity))

    pivot_sort_key = F.struct("collisions", "doc_id")
    pivots = materialize(
        members.groupBy("bucket").agg(F.max(pivot_sort_key).alias("pivot"))
    )
    non_pivot_members = materialize(
        members.join(pivots, "bucket")
        .filter(F.col("doc_id") != F.col("pivot.doc_id"))
        .select("bucket", "doc_id", "pivot")
    )
    pivot_edges = non_pivot_members.select(
        F.col("doc_id").alias("a"), F.col("pivot.doc_id").alias("b"), "pivot"
    )
    pivot_edges = materialize(_verified(pivot_edges, sets, similarity))

    cluster_centres = pivot_edges.groupBy(F.col("a").alias("doc_id")).agg(
        F.max("pivot").alias("centre")
    )
    cluster_id = F.coalesce("centre.doc_id", "doc_id").alias("star")
    clustered_members = materialize(
        non_pivot_members.join(cluster_centres, "doc_id", "left").select(
            "bucket", "doc_id", cluster_id
        )
    )
    unresolved_sets = materialize(
        sets.join(_find_unresolved_members(clustered_members), "doc_id")
    )
    pairs = _find_cross_cluster_pairs(
        _build_prefix_index(unresolved_sets, similarity.percent), similarity.percent
    )
    return pivot_edges.select("a", "b").unionByName(_verified(pairs, sets, similarity))


def _bucket_members(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, each with its ``collisions`` over all bands."""
    doc_buckets = unique_sketches.select("doc_id", F.explode("bands").alias("bucket"))
    bucket_sizes = materialize(
        doc_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    collisions = (
        F.sum(F.col("count") - 1).over(Window.partitionBy("doc_id")).alias("collisions")
    )
    return materialize(
        doc_buckets.join(bucket_sizes, "bucket").select("bucket", "doc_id", collisions)
    )


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Recompute full shingle sets for candidates only, since the sets are larger than their texts.

    Each bit of a set's ``parity`` indicates whether an odd number of its shingles hash to that bit.
    """
    num_bits = 64 * _PARITY_WORDS

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = similarity.shingle_sets(batch["text"])
        hashes = np.concatenate(sets).view(np.int64)
        offsets = lengths_to_offsets(list(map(len, sets)))
        parities = np.zeros((len(sets), _PARITY_WORDS), np.int64)
        np.bitwise_xor.at(
            parities, (row_indices(offsets), hashes % num_bits // 64), 1 << hashes % 64
        )
        return batch["doc_id"], to_list_array(hashes, offsets), list(parities)

    schema = "doc_id bigint, shingles array<bigint>, parity array<bigint>"
    return map_slices(texts.distinct(), shingle_batch, schema)


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct pairs whose exact Jaccard similarity meets the threshold."""
    percent = similarity.percent
    intersection_size = F.size(F.array_intersect("set_a", "set_b")).cast("bigint")
    total_size = F.size("set_a").cast("bigint") + F.size("set_b")
    return (
        pairs.distinct()
        .join(sets.select("doc_id", "shingles").toDF("a", "set_a"), "a")
        .join(sets.select("doc_id", "shingles").toDF("b", "set_b"), "b")
        .filter((100 + percent) * intersection_size >= percent * total_size)
        .select(pairs.columns)
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return ``doc_id`` and cluster id ``star`` for non-pivot members of multi-cluster buckets."""
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("star") != F.max("star")).alias("differ")
    )
    unresolved_buckets = materialize(bucket_flags.filter("differ"))
    return (
        members.join(unresolved_buckets, "bucket").select("doc_id", "star").distinct()
    )


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index of each set's prefix shingles for prefix filtering.

    With shingles sorted by ascending frequency, the overlap of two sets is at most the length of
    either suffix starting at their first shared shingle. This gives ``reach``, the maximum size of
    a set that can first match at that shingle. Boilerplate sorts last, outside the prefix.
    """
    # Compute these before the explode to avoid re-evaluating them for every shingle.
    set_columns = {
        "version": F.hash("shingles"),
        "size": F.size("shingles").cast("bigint"),
    }
    sets = sets.withColumns(set_columns)
    postings = sets.select(
        "doc_id", *set_columns, F.explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("count"), "shingle"
    )
    max_match_size = F.floor(F.col("left") * (100 + percent) / percent) - F.col("size")
    return materialize(
        postings.join(shared_shingles, "shingle")
        .withColumn("left", F.row_number().over(frequency_window).cast("bigint"))
        .filter(100 * F.col("left") >= percent * F.col("size"))
        .join(sets.select("doc_id", "version", "star", "parity"), ["doc_id", "version"])
        .select(
            "shingle", "doc_id", "star", "size", max_match_size.alias("reach"), "parity"
        )
    )


def _find_cross_cluster_pairs(prefix_index: DataFrame, percent: int) -> DataFrame:
    """Return all candidate pairs from different clusters, with the larger set as ``a``.

    Members of a shingle's largest cluster are never joined to each other. Other pairs must pass the
    parity filter in the join: each differing bit implies a shingle that is in only one of the sets.
    """
    size = F.col("size")
    max_match_size = F.col("reach")
    shingle_stats = materialize(
        prefix_index.filter(max_match_size >= size)
        .groupBy("shingle", "star")
        .agg(
            F.count("*").alias("members"),
            F.min(size).alias("size"),
            F.max(max_match_size).alias("reach"),
        )
        .groupBy("shingle")
        .agg(F.max_by("star", "members"), F.min(size), F.max(max_match_size))
        .toDF("shingle", "main_star", "least_size", "most_reach")
    )
    candidates = (
        prefix_index.join(shingle_stats, "shingle")
        .filter(
            (F.col("least_size") <= F.least(size, max_match_size))
            & (size <= F.col("most_reach"))
        )
        .withColumn("in_main", F.col("star") == F.col("main_star"))
    )
    join_sides = F.explode(F.array_distinct(F.array(F.lit(False), ~F.col("in_main"))))
    larger_df = candidates.withColumn("side", join_sides).alias("a")
    smaller_df = (
        candidates.filter(max_match_size >= size)
        .withColumnRenamed("in_main", "side")
        .alias("b")
    )

    size_a, size_b = F.col("a.size"), F.col("b.size")
    passes_size_filter = (size_b <= F.least(size_a, "a.reach")) & (
        size_a <= F.col("b.reach")
    )
    hamming_distance = sum(
        F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i]))
        for i in range(_PARITY_WORDS)
    )
    passes_parity_filter = (100 + percent) * hamming_distance <= (100 - percent) * (
        size_a + size_b
    )
    return (
        larger_df.join(smaller_df, ["shingle", "side"])
        .filter(
            (F.col("a.star") != F.col("b.star"))
            & passes_size_filter
            & passes_parity_filter
        )
        .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
    )
