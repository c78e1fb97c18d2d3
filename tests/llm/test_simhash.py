"""Tests for SimHash near-duplicate grouping, against a reference that hashes every shingle and compares all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from roomledger.llm import components, queries, simhash
from roomledger.llm.tables import read_documents
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.scaling import as_if_large, with_settings


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, 1))
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups |= dict.fromkeys(groups[a], groups[a])
    return {node: min(group) for node, group in groups.items()}


def brute_force_groups(fingerprints, max_distance=3):
    pairs = combinations(fingerprints.items(), 2)
    return reference_components(
        fingerprints,
        ((a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance),
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_corpus_groups_match_brute_force(spark, small_dir):
    fingerprints = {
        row.doc_id: fingerprint(row.text)
        for row in read_documents(spark, small_dir).collect()
    }
    groups = brute_force_groups(fingerprints)
    assert len(set(groups.values())) < len(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", groups[doc_id])
        for doc_id, bits in sorted(fingerprints.items())
    ]
    assert collect_rows(queries.near_duplicates(spark, small_dir)) == expected


def test_edge_case_texts_and_near_duplicates_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two words",
        "two\x0b WORDS ",
        "É",
        "é",
        "a\xa0b",
        "a b c d",
    ]
    texts += [f"{prose(1, 1500)} {prose(seed, 40)}" for seed in range(80)]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    groups = brute_force_groups(fingerprints)
    assert len(set(groups.values())) < len(set(fingerprints.values())) - 10
    result = simhash.find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, texts))
    )
    assert collect_rows(result) == [
        (doc_id, to_signed_int64(bits), groups[doc_id])
        for doc_id, bits in fingerprints.items()
    ]


@pytest.mark.parametrize("max_distance", [1, 3])
def test_splitting_oversized_buckets_preserves_components(
    spark, monkeypatch, max_distance
):
    rng = random.Random(4)
    base_hash = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 23)]
    fingerprints = {
        base_hash ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(9)))
        for _ in range(500)
    }
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 24)
    # A batch size this small also splits buckets across Arrow batches.
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        df = spark.createDataFrame(
            [(to_signed_int64(bits),) for bits in fingerprints], "fingerprint BIGINT"
        )
        edges = [
            (a % 2**64, b % 2**64)
            for a, b in simhash.find_near_duplicate_edges(df, max_distance).collect()
        ]
    expected = brute_force_groups({bits: bits for bits in fingerprints}, max_distance)
    assert 10 < len(set(expected.values())) < len(fingerprints) - 50
    assert reference_components(fingerprints, edges) == expected


def test_contracts_long_chains_and_star_graphs_over_multiple_iterations(
    spark, monkeypatch
):
    edges = [(node, node + 1) for node in range(300) if node % 100] + [
        (-1, node) for node in range(500, 700)
    ]
    monkeypatch.setattr(components, "TASK_LINKS", 80)
    with as_if_large(spark):
        roots = dict(
            components.connected_components(
                spark.createDataFrame(edges, "a BIGINT, b BIGINT")
            ).collect()
        )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert roots.keys() == expected.keys()
    assert (
        len({(roots[node], expected[node]) for node in roots})
        == len(set(roots.values()))
        == 4
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = prose(1, 3000)
    texts = [
        long_text,
        f"{long_text} more",
        long_text.upper(),
        prose(2),
        prose(2),
        None,
        "",
        prose(3),
    ]
    documents = with_conflicting_columns(
        make_documents(spark, texts, [5, 3, 4, 9, 9, 11, 10, None])
    )
    deduped_df = simhash.drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert collect_rows(deduped_df, "doc_id", "row") == [
        (None, "theirs"),
        (3, "theirs"),
        (9, "theirs"),
        (10, "theirs"),
    ]


def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    seeds, ids = zip(
        (1, None),
        (2, None),
        (2, None),
        (3, None),
        (3, 8),
        (4, 7),
        (5, 7),
        (6, 7),
        (6, 2),
    )
    with as_if_large(spark):
        actual = collect_rows(
            simhash.drop_near_duplicates(
                make_documents(spark, [*map(prose, seeds)], ids)
            ),
            "text",
            "doc_id",
        )
    assert actual == sorted(
        (prose(seed), doc_id) for seed, doc_id in enumerate([None, None, 8, 7, 7, 2], 1)
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
