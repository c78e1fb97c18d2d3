"""Tests for fair-queue source mixing and the prefix sums it relies on."""

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from roomledger.llm import mixing, queries, slices
from roomledger.llm.tables import read_documents
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns


def reference_targets(sizes, weights, budget):
    capped = {}
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        budget_per_weight = (budget - sum(capped.values())) / sum(uncapped.values())
        shares = {
            source: budget_per_weight * weight for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped
    return capped


def assert_mixed_by_cycle(result, documents):
    documents_by_id = {
        row.doc_id: row
        for row in documents.select("doc_id", "text", "source").collect()
    }
    by_source = defaultdict(list)
    for row in result.collect():
        document = documents_by_id.pop(row.doc_id)
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", document.text or ""))
        assert row.taken in {repeats * row.size for repeats in range(4)}
        by_source[document.source].append(row)
    assert not documents_by_id
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([1, 2, 3])
        )
    )
    max_doc_size = max(row.size for rows in by_source.values() for row in rows)
    for source, target in reference_targets(
        sizes, weights, sum(sizes.values())
    ).items():
        rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= max_doc_size
    assert (
        0
        <= sum(row.taken - row.size for rows in by_source.values() for row in rows)
        < max_doc_size
    )


def test_source_mix_approximates_targets_without_python_udfs(spark, small_dir):
    result = queries.source_mix(spark, small_dir)
    assert_mixed_by_cycle(result, read_documents(spark, small_dir))
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(result))


def test_caps_small_sources_iteratively_and_counts_edge_case_rows(spark):
    doc_counts = {
        "big": 400,
        "Z": 2,
        "": 30,
        None: 45,
        "é": 5,
        "\U0001f600": 60,
        "\uffff": 9,
    }
    sources = [
        *Counter(doc_counts).elements(),
        "silent",
        "silent",
        "silent",
        "big",
        "big",
        "big",
    ]
    texts = [
        "word " * (1 + i % 7) for i in range(sum(doc_counts.values()))
    ] + EDGE_CASE_TEXTS[:6]
    documents = with_conflicting_columns(
        make_documents(spark, texts, [None, *range(len(texts) - 1)], sources)
    )
    assert_mixed_by_cycle(
        mixing.count_sampled_words(mixing.build_mixing_schedule(documents, (1, 2, 3))),
        documents,
    )


def test_every_prefix_matches_weights_regardless_of_partitioning(spark):
    documents = make_documents(
        spark, ["one two"] * 300, sources=["a"] * 200 + ["b"] * 80 + ["unnamed"] * 20
    )
    first, second = (
        mixing.apply_mixing_schedule(
            df, mixing.build_mixing_schedule(df, {"a": 1, "b": 3}, budget_share=0.8)
        ).collect()
        for df in (documents, documents.repartition(7))
    )
    assert first == second
    assert Counter(row.source for row in first) == {"a": 60, "b": 180}
    assert all(
        abs(a_count - n / 4) <= 1
        for n, a_count in enumerate(accumulate(row.source == "a" for row in first), 1)
    )
    b_ids = [row.doc_id for row in first if row.source == "b"]
    assert sorted(b_ids[:80]) == sorted(b_ids[80:160]) == list(range(200, 280))
    assert b_ids[:80] != b_ids[80:160]


def test_duplicate_rows_are_treated_as_separate_documents(spark):
    documents = with_conflicting_columns(
        make_documents(spark, ["a b", "a b", EDGE_CASE_TEXTS[6]], [1, 1, None])
    )
    schedule = mixing.build_mixing_schedule(documents, {None: 1})
    assert collect_rows(mixing.count_sampled_words(schedule), "doc_id", "taken") == [
        (None, 60_000),
        (1, 2),
        (1, 2),
    ]
    assert collect_rows(
        mixing.apply_mixing_schedule(documents, schedule)
    ) == collect_rows(documents)


def test_rows_with_duplicate_ids_preserve_text_and_source(spark):
    texts = ["a b", "c d", "a b", "e f", "g h", "i j"]
    ids = [None, None, None, 1, 1, 1]
    documents = make_documents(
        spark, texts, ids, ["x", "x", "y", "x", "y", "y"]
    ).withColumn("content", F.lit("theirs"))
    mixed_df = mixing.apply_mixing_schedule(
        documents, mixing.build_mixing_schedule(documents, {"x": 1, "y": 1})
    )
    assert collect_rows(mixed_df) == collect_rows(documents)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_samples_nothing_when_corpus_has_no_words(spark, texts):
    result = mixing.count_sampled_words(
        mixing.build_mixing_schedule(make_documents(spark, texts), (1, 2, 3))
    )
    assert collect_rows(result, "target", "taken") == [(0.0, 0)] * len(texts)


def test_prefix_sums_split_skewed_key_across_range_partitions(spark):
    rng = random.Random(1)
    values = sorted(
        (rng.choice(["hot", "hot", f"k{number % 50}"]), number, number % 9)
        for number in range(4000)
    )
    df = spark.createDataFrame(
        values, "key STRING, number INT, amount INT"
    ).repartition(5)
    prefix_sums = slices.with_exclusive_prefix_sums(
        df, ["key", "number"], before=F.col("amount")
    )
    assert [row[-1] for row in collect_rows(prefix_sums)] == list(
        accumulate((row[2] for row in values[:-1]), initial=0)
    )
    partitioner = slices.build_range_partitioner(df.select("key", "number"))
    assert (
        max(
            size
            for _, size in df.groupBy(partitioner(F.col("key"), F.col("number")))
            .count()
            .collect()
        )
        < 1000
    )
