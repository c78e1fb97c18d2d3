"""End-to-end tests for the five-stage corpus pipeline. The email address in the small corpus is fictitious."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roomledger.llm import simhash
from roomledger.llm.tables import read_documents, read_labels
from roomledger.sources.scratch import checkpoint_to_parquet
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns


def run_stages(spark, documents, data_dir):
    results = [documents]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_to_parquet(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == documents.dtypes for result in results[:-1])
    return results


def collect_doc_ids(documents):
    return [doc_id for (doc_id,) in collect_rows(documents, "doc_id")]


def test_each_stage_consumes_previous_stage_output(spark, small_dir):
    input_df, non_toxic_df, deduped_df, redacted_df, mixed_df, tokenized_df = (
        run_stages(spark, read_documents(spark, small_dir), small_dir)
    )

    labels = dict(read_labels(spark, small_dir, "toxic").collect())
    dropped_ids = {*collect_doc_ids(input_df)} - {*collect_doc_ids(non_toxic_df)}
    total_by_label = Counter(labels.values())
    dropped_by_label = Counter(labels.get(doc_id) for doc_id in dropped_ids)
    assert (
        dropped_by_label[1] > 0.6 * total_by_label[1]
        and dropped_by_label[0] < 0.02 * total_by_label[0]
    )

    assert collect_doc_ids(deduped_df) == sorted(
        {
            row.component_id
            for row in simhash.find_near_duplicate_groups(non_toxic_df).collect()
        }
    )
    assert len(collect_doc_ids(deduped_df)) < len(collect_doc_ids(non_toxic_df))

    assert collect_doc_ids(redacted_df) == collect_doc_ids(deduped_df)
    assert redacted_df.where(
        "contains(text, 'example.com') OR n_chars != length(text)"
    ).isEmpty()
    assert not deduped_df.where("contains(text, 'example.com')").isEmpty()

    row_counts = Counter(collect_rows(mixed_df))
    assert (
        row_counts.keys() < set(collect_rows(redacted_df))
        and 1 < max(row_counts.values()) <= 3
    )

    expected = [
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text in collect_rows(mixed_df, "doc_id", "text")
    ]
    assert collect_rows(tokenized_df, "doc_id", "decoded_sha256") == expected
    assert collect_rows(corpus_pipeline.run(spark, small_dir)) == collect_rows(
        tokenized_df
    )


@pytest.mark.parametrize("texts", [[], [*EDGE_CASE_TEXTS, "write to ann@example.com"]])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, texts):
    spark.createDataFrame([], "doc_id BIGINT, toxic INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    ids = [0, 1, 2, 3, 3, None, 6, 7, 8][: len(texts)]
    documents = with_conflicting_columns(make_documents(spark, texts, ids)).withColumn(
        "with`tick", F.lit("theirs")
    )
    _, non_toxic_df, deduped_df, redacted_df, mixed_df, tokenized_df = run_stages(
        spark, documents, str(tmp_path)
    )
    assert collect_rows(non_toxic_df) == collect_rows(documents)
    assert collect_rows(redacted_df.drop("text")) == collect_rows(
        deduped_df.drop("text")
    )
    assert redacted_df.where("contains(text, 'ann@')").isEmpty()
    assert (
        collect_doc_ids(mixed_df)
        == collect_doc_ids(tokenized_df)
        == ([None, 3, 6, 7, 8] if texts else [])
    )
