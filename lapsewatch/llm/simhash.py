"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016). For a Hamming radius ``r``,
each bit position is assigned a non-zero vector of ``r + 1`` bits, and the mask for a vector ``v`` selects the
positions whose vector has an odd dot product with ``v``. Any ``r`` vectors are orthogonal to some non-zero
``v``, so two fingerprints within the radius collide under at least one mask and there are no false negatives.

Fingerprints are deduplicated before the search. Oversized buckets are split recursively on their remaining
free bits, so tasks only compare small buckets and no bucket is truncated.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lapsewatch.errors import SetupError
from lapsewatch.llm.batches import Columns, map_batches, with_text_columns
from lapsewatch.llm.components import find_connected_components, merge_local_components
from lapsewatch.llm.frames import ROW_KEY, join_documents, adaptive_join, row_key
from lapsewatch.operators.joins import salted_join
from lapsewatch.session import checkpoint, create_local_dataframe, stored

FINGERPRINT_BITS = 64
SEED = 42
# The number of hash tables doubles with each additional bit of radius.
MAX_RADIUS = 6
# Maximum number of distinct fingerprints compared pairwise in one bucket.
BUCKET_SIZE = 512

_NULL_ID_SENTINEL = 2**63 - 1
_NODE_TYPE = "struct<first_id: long, bits: long>"
_HASHES_PER_STEP = 2**16 - 1


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (its connected component's smallest id).

    Documents are connected if their fingerprints are within Hamming distance ``radius``. Text is never truncated.
    Null or blank text has fingerprint zero and is matched normally. Duplicate rows are preserved. Rows with a
    null id are also matched, but never supply the component id. Empty input returns an empty result.
    A fingerprint bit is 0 when the shingle votes tie. Other columns are ignored.
    """
    components_df = _with_component_roots(docs_df, shingle_words, radius, bucket_size)
    return components_df.select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), FINGERPRINT_BITS // 4, "0").alias("fingerprint"),
        F.nullif(F.col("root.first_id"), F.lit(_NULL_ID_SENTINEL)).alias(
            "component_id"
        ),
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row with the smallest id per :func:`find_near_duplicate_groups` group, preserving all columns."""
    components_df = _with_component_roots(docs_df, shingle_words, radius, BUCKET_SIZE)
    is_root = (
        F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL)) == F.col("root.first_id")
    ) & (F.col("bits") == F.col("root.bits"))
    flagged_df = stored(components_df.select(ROW_KEY, "root", is_root.alias("is_root")))
    # Duplicate ids can give a group multiple root rows. Remove all of them, then add one back.
    root_counts_df = (
        flagged_df.where("is_root")
        .groupBy("root")
        .agg(F.min(ROW_KEY).alias("chosen"), F.count("*").alias("rows"))
    )
    tied_roots_df = checkpoint(root_counts_df.where("rows > 1"))
    non_root_keys_df = flagged_df.where("NOT is_root").select(ROW_KEY)
    if not tied_roots_df.count():
        return join_documents(docs_df, non_root_keys_df.distinct(), "anti")
    tied_keys_df = (
        flagged_df.where("is_root").join(tied_roots_df, "root", "semi").select(ROW_KEY)
    )
    selected_roots_df = join_documents(
        docs_df, tied_roots_df.select(F.col("chosen").alias(ROW_KEY)), "semi"
    )
    unique_roots_df = join_documents(
        docs_df, non_root_keys_df.union(tied_keys_df).distinct(), "anti"
    )
    return unique_roots_df.union(selected_roots_df.dropDuplicates(["doc_id", "text"]))


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Hash each ASCII-lowercased word shingle with XXH64. Text shorter than a shingle yields one hash, blank text none."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer, setting each bit that is set in more than half of the shingle hashes."""
    hashes = shingle_hashes(text, shingle_words)
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed masks that include ``base_mask``, such that any ``radius`` other bits are all unset in some mask."""
    # Put unit vectors first so that every mask gains a bit whenever more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1]
    masks = {
        base_mask % 2**FINGERPRINT_BITS
        | sum(
            (vectors[i % len(vectors)] & v).bit_count() % 2 << bit
            for i, bit in enumerate(free_bits)
        )
        for v in vectors
    }
    return sorted(
        mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS) for mask in masks
    )


def build_fingerprint_edges(
    nodes_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Build a sparse edge list with a path between any two ``node`` values whose ``bits`` are within ``radius``."""
    spark = nodes_df.sparkSession
    pending_df, masks, leaf_dfs = (
        nodes_df.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        # A mask that cannot be refined has at most ``radius`` free bits, so its buckets are small.
        refinements = [
            {
                "mask": mask,
                "finer": refined_mask,
                "divisible": refined_mask not in covering_masks(radius, refined_mask),
            }
            for mask in masks
            for refined_mask in covering_masks(radius, mask)
        ]
        refinements_df = F.broadcast(
            create_local_dataframe(
                spark, refinements, "mask long, finer long, divisible boolean"
            )
        )
        bucketed_df = pending_df.join(refinements_df, "mask").selectExpr(
            "node", "divisible", "finer AS mask", "node.bits & finer AS key"
        )
        bucket_sizes_df = bucketed_df.where("divisible").groupBy("mask", "key").count()
        oversized_df = checkpoint(bucket_sizes_df.where(F.col("count") > bucket_size))
        masks = oversized_df.agg(F.collect_set("mask")).first()[0]
        if masks:
            bucketed_df = stored(
                adaptive_join(bucketed_df, oversized_df, ["mask", "key"], ["node"])
            )
            pending_df = bucketed_df.where("count IS NOT NULL").select("node", "mask")
            bucketed_df = bucketed_df.where("count IS NULL")
        leaf_dfs.append(bucketed_df.select("mask", "key", "node"))
    buckets_df = (
        reduce(DataFrame.union, leaf_dfs)
        .groupBy("mask", "key")
        .agg(F.collect_list("node").alias("nodes"))
    )
    candidates_df = buckets_df.where(F.size("nodes") > 1).select("nodes")
    return map_batches(
        candidates_df,
        partial(_link_buckets, radius),
        f"node {_NODE_TYPE}, peer {_NODE_TYPE}",
    )


def _with_component_roots(
    docs_df: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= radius <= MAX_RADIUS:
        raise SetupError(
            f"a shingle needs a word, and the radius must be from 0 to {MAX_RADIUS}"
        )
    hashed_df = with_text_columns(
        docs_df.select("doc_id", "text"),
        partial(_compute_fingerprints, shingle_words),
        "bits long",
    )
    fingerprints_df = stored(
        hashed_df.select(F.col("doc_id").cast("long"), row_key().alias(ROW_KEY), "bits")
    )
    min_doc_id = F.coalesce(F.min("doc_id"), F.lit(_NULL_ID_SENTINEL)).alias("first_id")
    nodes_df = checkpoint(
        fingerprints_df.groupBy("bits")
        .agg(min_doc_id)
        .select(F.struct("first_id", "bits").alias("node"))
    )
    roots_df = find_connected_components(
        build_fingerprint_edges(nodes_df, radius, bucket_size)
    )
    labels_df = nodes_df.join(roots_df, "node", "left").selectExpr(
        "node.bits", "coalesce(root, node) AS root"
    )
    return salted_join(fingerprints_df, labels_df, ["bits"], [ROW_KEY], "inner")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    return [
        [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    ]


def _link_buckets(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Compare pairs within each bucket, and link each node only to the smallest node in its batch-local component."""
    for batch in batches:
        nodes = batch["nodes"].flatten()
        bits = nodes.field("bits").to_numpy().view(np.uint64)
        bucket_sizes = batch["nodes"].value_lengths().to_numpy()
        bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        node_keys = np.rec.fromarrays(
            [nodes.field("first_id").to_numpy(), bits.view(np.int64)]
        )
        _, unique_idx, node_ids = np.unique(
            node_keys, return_index=True, return_inverse=True
        )
        roots = np.arange(len(unique_idx))
        left_idx = np.arange(len(bits))
        for offset in range(1, bucket_sizes.max(initial=0)):
            left_idx = left_idx[left_idx + offset < bucket_end[left_idx]]
            match_idx = left_idx[
                np.bitwise_count(bits[left_idx] ^ bits[left_idx + offset]) <= radius
            ]
            roots = merge_local_components(
                roots, node_ids[match_idx], node_ids[match_idx + offset]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(unique_idx)))
        yield nodes.take(unique_idx[non_roots]), nodes.take(
            unique_idx[roots[non_roots]]
        )
