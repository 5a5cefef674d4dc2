"""Tests comparing SimHash fingerprints, edges and near-duplicate groups with a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from lapsewatch.llm import queries
from lapsewatch.llm.components import find_connected_components
from lapsewatch.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.rows import frame


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def smallest_reachable(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    roots = {}
    for start in sorted(fingerprints):
        queue = [] if start in roots else [start]
        roots.setdefault(start, start)
        for node in queue:
            for candidate, bits in fingerprints.items():
                if (
                    candidate not in roots
                    and ((bits ^ fingerprints[node]) % 2**64).bit_count() <= radius
                ):
                    roots[candidate] = start
                    queue.append(candidate)
    return roots


def find_groups_brute_force(rows) -> list[tuple]:
    fingerprints = {doc_id: compute_reference_simhash(text) for doc_id, text in rows}
    roots = smallest_reachable(fingerprints, 2)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id]) for doc_id, _ in rows
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("fixed", [0, -(2**40) | 0x5555])
def test_some_mask_excludes_each_bit_combination_within_radius(radius, fixed):
    masks = covering_masks(radius, fixed)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    assert len(masks) == 2 ** (radius + 1) - 1 and all(
        mask & fixed == fixed for mask in masks
    )
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations(free_bits, radius)
    )


@pytest.mark.parametrize("bucket_size", [2, 1000])
def test_splitting_oversized_buckets_preserves_connectivity(spark, bucket_size):
    rng = random.Random(5)
    base_fingerprint = -0x1234_5678_9ABC_DEF0
    variants = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(24), rng.randint(2, 6)))
        for _ in range(600)
    }
    fingerprints = dict(enumerate(variants))
    nodes = frame(spark, "first_id long, bits long", *fingerprints.items()).select(
        F.struct("*").alias("node")
    )
    actual = find_connected_components(
        build_fingerprint_edges(nodes, 2, bucket_size)
    ).selectExpr("node.first_id AS id", "root.first_id")
    expected = [
        (node, root)
        for node, root in smallest_reachable(fingerprints, 2).items()
        if node != root
    ]
    assert 100 < len(expected) < len(fingerprints) - 100
    assert_same_rows(actual, expected)


def test_connected_components_of_long_path_and_large_star_graphs(spark):
    path = random.Random(1).sample(range(500), 500)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 900)), (7, 7)]
    expected = [(node, 0) for node in range(1, 500)] + [
        (node, 500) for node in (*range(501, 900), 999)
    ]
    assert_same_rows(
        find_connected_components(frame(spark, "node long, peer long", *edges)),
        expected,
    )


def test_groups_edge_case_long_edited_and_duplicate_documents(spark):
    base_text = prose(1, 3000)
    edited_texts = [f"{base_text} {prose(seed, seed)}" for seed in range(30)]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *edited_texts,
                base_text.upper(),
                "a b c d",
                prose(2, 70_000),
                *["same old"] * 100,
            ]
        )
    ]
    rows += rows[:8]
    assert_same_rows(
        find_near_duplicate_groups(
            with_conflicting_columns(frame(spark, DOCS_SCHEMA, *rows))
        ),
        find_groups_brute_force(rows),
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (5, "a b c"),
        (3, "A B C"),
        (3, "a  b c"),
        (3, "other words"),
        (8, "x y"),
        (8, "x y"),
        (None, "x y"),
    ]
    rows += [(None, "nameless"), (None, "nameless"), (11, None), (12, " ")]
    docs = with_conflicting_columns(frame(spark, DOCS_SCHEMA, *rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and deduplicated_df.exceptAll(docs).isEmpty()
    )
    actual = [
        (row.doc_id, " ".join((row.text or "").lower().split()))
        for row in deduplicated_df.collect()
    ]
    assert_same_rows(
        actual,
        [(3, "a b c"), (3, "other words"), (8, "x y"), (None, "nameless"), (11, "")],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_query_matches_brute_force_on_sample_documents(spark, data_dir):
    rows = collect_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        queries.simhash_groups(spark, data_dir), find_groups_brute_force(rows)
    )
