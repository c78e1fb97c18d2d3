"""Tests for best-fit-decreasing packing, verified against a linear search and by unpacking the output."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from roomledger.llm import bpe, packing, queries
from roomledger.llm.tables import read_documents
from roomledger.llm.vocabulary import load_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)

END_OF_TEXT_ID = 50256


def unpack_sequences(sequences, length):
    """Validate the layout of each packed sequence and return the token ids by document id."""
    chunks_by_doc = defaultdict(dict)
    for row in sequences:
        ids, positions = (
            np.frombuffer(buffer, "<u2").tolist()
            for buffer in (row.input_ids, row.position_ids)
        )
        assert len(ids) == len(positions) == length
        assert (row.cu_seqlens[0], row.cu_seqlens[-1]) == (0, row.n_tokens)
        assert set(ids[row.n_tokens :]) <= {END_OF_TEXT_ID} and not any(
            positions[row.n_tokens :]
        )
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, pairwise(row.cu_seqlens), strict=True
        ):
            assert positions[start:end] == list(range(end - start))
            assert offset % length == 0 and offset not in chunks_by_doc[doc_id]
            chunks_by_doc[doc_id][offset] = ids[start:end]
    return {
        doc_id: [token_id for pos in sorted(chunks) for token_id in chunks[pos]]
        for doc_id, chunks in chunks_by_doc.items()
    }


def expected_token_ids(documents):
    rows = documents.select("doc_id", bpe.encode("text", load_vocabulary())).collect()
    return {
        doc_id: [*np.frombuffer(ids, "<u4").tolist(), END_OF_TEXT_ID]
        for doc_id, ids in rows
    }


@pytest.mark.parametrize("length", [1, 7, 64, 100])
def test_best_fit_selects_sequence_with_least_remaining_capacity(length):
    sizes = sorted(
        random.Random(length).choices(range(1, length + 1), k=400), reverse=True
    )
    remaining = []
    for size, sequence_id in zip(
        sizes, packing.pack_best_fit(sizes, length), strict=True
    ):
        if candidates := [capacity for capacity in remaining if capacity >= size]:
            assert remaining[sequence_id] == min(candidates)
        else:
            assert sequence_id == len(remaining)
            remaining.append(length)
        remaining[sequence_id] -= size


def test_packed_corpus_round_trips_with_little_padding(spark, tiny_dir, tmp_path):
    queries.packed_sequences(spark, tiny_dir, str(tmp_path / "packed"))
    sequences = spark.read.parquet(str(tmp_path / "packed")).collect()
    assert unpack_sequences(sequences, 2048) == expected_token_ids(
        read_documents(spark, tiny_dir)
    )
    assert sum(row.n_tokens for row in sequences) > 0.97 * 2048 * len(sequences)


def test_edge_case_texts_pack_identically_regardless_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 10 * seed) for seed in range(30))]
    documents = with_conflicting_columns(
        make_documents(spark, texts, [None, *range(len(texts) - 1)])
    )
    first, second = (
        sorted(
            packing.pack_documents(
                df, load_vocabulary(), 256, shard_bytes=100_000
            ).collect()
        )
        for df in (documents, documents.repartition(5))
    )
    assert first == second
    assert len({row.shard for row in first}) > 2
    assert unpack_sequences(first, 256) == expected_token_ids(documents)


def test_exported_matrices_can_be_memory_mapped(spark, tmp_path):
    documents = make_documents(spark, [prose(seed, 10 * seed) for seed in range(30)])
    packed = packing.pack_documents(
        documents, load_vocabulary(), 256, shard_bytes=10_000
    )
    manifest = packing.export_matrices(packed, str(tmp_path / "new one"), 2)
    sequences = iter(sorted(packed.collect()))
    for name, count, n_tokens in sorted(manifest.collect()):
        files = (
            tmp_path / "new one" / name / f"{part}.npy"
            for part in ("input_ids", "position_ids", "cu_seqlens")
        )
        ids, positions, cu_seqlens = (np.load(file, mmap_mode="r") for file in files)
        assert (
            ids.shape == positions.shape == (count, 256)
            and cu_seqlens[:, -1].sum() == n_tokens
        )
        for i, row in zip(range(count), sequences):
            assert (ids[i].tobytes(), positions[i].tobytes()) == (
                row.input_ids,
                row.position_ids,
            )
            assert np.unique(cu_seqlens[i]).tolist() == row.cu_seqlens
    assert not list(sequences)


def test_preserves_duplicate_rows_and_handles_empty_input(spark, tmp_path):
    (row,) = packing.pack_documents(
        make_documents(spark, ["one", "one"], [7, 7]), load_vocabulary(), 4
    ).collect()
    assert (row.doc_ids, row.cu_seqlens) == ([7, 7], [0, 2, 4])
    empty_df = packing.pack_documents(make_documents(spark, []), load_vocabulary())
    assert packing.write_packed(empty_df, str(tmp_path / "nothing")).isEmpty()


def test_null_id_documents_are_distributed_across_shards(spark):
    documents = make_documents(
        spark, [prose(seed, 20) for seed in range(300)], [None] * 300
    )
    packed = packing.pack_documents(
        documents, load_vocabulary(), 256, shard_bytes=5_000
    )
    docs_per_shard = [
        count
        for _, count in packed.selectExpr("shard", "explode(doc_ids)")
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert sum(docs_per_shard) == 300 and max(docs_per_shard) < 100
