"""Tests for SimHash fingerprints, covering masks and near-duplicate grouping."""

from functools import reduce
from itertools import combinations
from operator import xor
from random import Random

import numpy as np
import pytest
import xxhash

from tests.builders import create_df
from tests.compare import assert_same_rows, rank, records, to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    assert_clashing_columns_kept,
    make_document,
    create_documents_df,
    prose,
    with_clashing_columns,
)
from ticklake.llm.simhash import SimHash, covering_masks

BITS = (np.int64(1) << np.arange(64)).tolist()
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *(make_document(20 - n, prose(1, 600 + 6 * n)) for n in range(20)),
    make_document(30, prose(112).upper().replace(" ", "\n")),
    make_document(31, "a b c d e"),
]


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(fingerprints: list[int]) -> dict[int, frozenset]:
    groups = {fp: frozenset([fp]) for fp in fingerprints}
    for a, b in combinations(list(groups), 2):
        if ((a ^ b) % 2**64).bit_count() <= 4 and b not in groups[a]:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return groups


@pytest.fixture(scope="module")
def expected() -> list[dict]:
    fingerprints = [reference_fingerprint(row["text"]) for row in ROWS]
    groups = reference_duplicate_groups(fingerprints)

    def min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                row["doc_id"]
                for row, fp in zip(ROWS, fingerprints)
                if fp in groups[fingerprint]
            ),
            key=rank,
        )

    return [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{fp:016x}",
            "component_id": min_doc_id(fp),
        }
        for row, fp in zip(ROWS, fingerprints)
    ]


def test_every_four_bit_difference_is_excluded_by_some_mask():
    bit_diffs = np.array(list(combinations(BITS, 4))).sum(axis=1)
    masks = covering_masks(4)
    assert len(masks) == 31 and min((mask % 2**64).bit_count() for mask in masks) >= 32
    assert np.any([bit_diffs & mask == 0 for mask in masks], axis=0).all()


def test_groups_match_all_pairs_reference(spark, expected):
    assert_same_rows(
        SimHash().groups(with_clashing_columns(create_documents_df(spark, ROWS))),
        expected,
    )


def test_keeps_one_row_per_duplicate_group(spark, expected):
    deduplicated = records(
        SimHash().apply(with_clashing_columns(create_documents_df(spark, ROWS)))
    )
    representatives = {
        tuple(row.values()) for row in expected if row["doc_id"] == row["component_id"]
    }
    assert sorted(rank(row["doc_id"]) for row in deduplicated) == sorted(
        rank(row[0]) for row in representatives
    )
    assert_clashing_columns_kept(deduplicated)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = Random(3)
    cluster = [
        reduce(xor, rng.sample(BITS[::2], rng.randint(3, 7)), -77) for _ in range(400)
    ]
    chain = [reduce(xor, BITS[: 4 * n], 12345) for n in range(17)]
    fingerprints = [*cluster, *chain, *chain, 2**40 - 2**10, 2**40 - 2**15]
    df = create_df(spark, "fingerprint bigint", [(fp,) for fp in fingerprints])

    linked = to_sorted_tuples(SimHash(max_bucket=16).link(df))
    components = {
        frozenset(fp for fp, component in linked if component == root)
        for _, root in linked
    }
    assert len(linked) == len(fingerprints) and components == set(
        reference_duplicate_groups(fingerprints).values()
    )
