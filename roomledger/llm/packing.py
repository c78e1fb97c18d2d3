"""Pack tokenized documents into fixed-length training sequences with best-fit decreasing bin packing.

Only documents longer than a sequence are split, and no tokens are dropped (Ding et al., "Fewer
Truncations Improve Language Modeling", 2024). Chunks are hash-partitioned into shards of bounded size, and each
shard is packed independently, so token ids are shuffled only once. The hash includes the chunk's tokens, so
duplicate or null ``doc_id`` values do not cause skew.
"""

from collections import defaultdict
from math import ceil
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from roomledger.llm.bpe import encode
from roomledger.llm.slices import distribute_round_robin
from roomledger.llm.vocabulary import Vocabulary
from roomledger.sources import folders

END_OF_TEXT = "<|endoftext|>"

_PACKED_SCHEMA = (
    "shard INT, sequence INT, n_tokens INT, doc_ids ARRAY<BIGINT>, doc_offsets ARRAY<BIGINT>, "
    "cu_seqlens ARRAY<INT>, input_ids BINARY, position_ids BINARY"
)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    seq_length: int = 2048,
    separator: str = END_OF_TEXT,
    shard_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Tokenize each ``text``, append ``separator``, and return one row per packed sequence of ``seq_length`` tokens.

    - ``shard`` and ``sequence`` identify the row, and ``n_tokens`` is its token count excluding padding.
    - ``input_ids`` and ``position_ids`` are matrix rows of little-endian integers, each ``vocabulary.id_bytes``
      wide. Positions restart at 0 for each segment. Padding uses ``separator`` with position 0.
    - ``cu_seqlens`` is 0 followed by each segment's end offset, as expected by variable-length attention.
    - ``doc_ids`` and ``doc_offsets`` give each segment's source document and its token offset in that document.

    Null or empty text yields only the separator. Duplicate rows are packed separately, and a null ``doc_id`` is passed
    through. Empty input returns no rows. Each shard holds the tokens of about ``shard_bytes`` of text.
    """
    id_bytes = vocabulary.id_bytes
    separator_id = vocabulary.added[separator.encode()]
    if not 0 < seq_length <= 256**id_bytes:
        raise ValueError(
            f"The length must be from 1 to {256**id_bytes}, so that positions are as wide as ids."
        )
    ((text_bytes,),) = documents.selectExpr(
        "sum(coalesce(octet_length(text), 0) + 1)"
    ).collect()
    num_shards = ceil((text_bytes or 1) / shard_bytes)

    token_ids = F.concat(
        encode("text", vocabulary, id_bytes),
        F.lit(separator_id.to_bytes(id_bytes, "little")),
    )
    offsets = F.expr(f"sequence(0, octet_length(ids) DIV {id_bytes} - 1, {seq_length})")
    chunks = (
        documents.select(F.col("doc_id").cast("long"), token_ids.alias("ids"))
        .withColumn("offset", F.explode(offsets))
        .withColumn(
            "ids",
            F.expr(f"substring(ids, offset * {id_bytes} + 1, {seq_length * id_bytes})"),
        )
        .withColumn(
            "shard",
            F.pmod(F.xxhash64("doc_id", "offset", "ids"), num_shards).cast("int"),
        )
    )

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, seq_length, np.dtype(f"<u{id_bytes}"), separator_id)

    return (
        distribute_round_robin(chunks, F.col("shard"), num_shards)
        .groupBy("task", "shard")
        .applyInArrow(pack, _PACKED_SCHEMA)
    )


def write_packed(packed: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of ``pack_documents`` as Parquet to a new directory and read it back.

    Concatenating the values of a binary column gives its matrix in row-major order.
    """
    packed.write.option("parquet.enable.dictionary", False).parquet(
        output_dir, compression="zstd"
    )
    return packed.sparkSession.read.schema(packed.schema).parquet(output_dir)


def export_matrices(packed: DataFrame, output_dir: str, id_bytes: int) -> DataFrame:
    """Write each shard to a directory of ``.npy`` files that a trainer can memory-map, and return the manifest.

    ``input_ids``, ``position_ids`` and ``cu_seqlens`` have one row per sequence. Shorter ``cu_seqlens`` rows are
    padded with their last offset. ``output_dir`` must be accessible to executors through a pyarrow file system.
    Task retries are idempotent, and the export is complete once ``output_dir/listing`` is fully written.
    """
    spark = packed.sparkSession
    root = folders.qualify_path(spark, output_dir)
    if folders.exists(spark, root):
        raise FileExistsError(f"{output_dir} exists already.")

    def export_shard(sequences: pa.Table) -> pa.Table:
        sequences, shard_name = (
            sequences.sort_by("sequence"),
            f"shard-{sequences['shard'][0].as_py():07d}",
        )
        cu_seqlens, offsets = flatten_lists(sequences["cu_seqlens"])
        padded_indices = np.minimum(
            offsets[:-1, None] + np.arange(np.diff(offsets).max()),
            offsets[1:, None] - 1,
        )
        matrices = {"cu_seqlens": cu_seqlens[padded_indices]}
        for column in ("input_ids", "position_ids"):
            data, _ = flatten_bytes(sequences[column].combine_chunks())
            matrices[column] = data.view(f"<u{id_bytes}").reshape(len(sequences), -1)
        fs, path = FileSystem.from_uri(quote(f"{root}/{shard_name}", safe="/:@"))
        fs.create_dir(path)
        for column, matrix in matrices.items():
            with fs.open_output_stream(temp_path := f"{path}/_{uuid4().hex}") as stream:
                np.save(stream, matrix)
            fs.move(temp_path, f"{path}/{column}.npy")
        return pa.table(
            {
                "name": [shard_name],
                "sequences": [len(sequences)],
                "n_tokens": [np.sum(sequences["n_tokens"])],
            }
        )

    manifest = packed.groupBy("shard").applyInArrow(
        export_shard, "name STRING, sequences BIGINT, n_tokens BIGINT"
    )
    manifest.write.parquet(f"{root}/listing")
    return spark.read.schema(manifest.schema).parquet(f"{root}/listing")


class _OpenSequences:
    """Partially filled sequences indexed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, seq_length: int) -> None:
        self._leaves = 1 << seq_length.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_id: int, capacity: int) -> None:
        self._with_room[capacity].append(sequence_id)
        self._refresh(capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the fullest sequence that fits ``size`` tokens and return its id and remaining capacity, or None."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < size)
        capacity = node - self._leaves
        sequence_id = self._with_room[capacity].pop()
        self._refresh(capacity)
        return sequence_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        tree = self._greatest
        tree[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def pack_best_fit(sizes: list[int], seq_length: int) -> list[int]:
    """Assign each chunk, in order, to the fullest sequence that fits it or to a new one. Return the sequence ids."""
    open_sequences = _OpenSequences(seq_length)
    num_sequences = 0
    assignments = []
    for size in sizes:
        sequence_id, capacity = open_sequences.take_tightest(size) or (
            num_sequences,
            seq_length,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        assignments.append(sequence_id)
        if capacity > size:
            open_sequences.add(sequence_id, capacity - size)
    return assignments


def _pack_shard(
    chunks: pa.Table, seq_length: int, id_dtype: np.dtype, pad_id: int
) -> pa.Table:
    # Sort into a total order so that task retries pack identically, regardless of input row order.
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "offset", "ids")]
    )
    data, offsets = flatten_bytes(chunks["ids"].combine_chunks())
    token_ids = data.view(id_dtype)
    offsets = offsets // id_dtype.itemsize
    sizes = np.diff(offsets)

    longest_first = np.argsort(-sizes, kind="stable")
    assignments = np.array(pack_best_fit(sizes[longest_first].tolist(), seq_length))
    packed_order = longest_first[np.argsort(assignments, kind="stable")]
    sequence_ids = np.sort(assignments)
    sequence_offsets = lengths_to_offsets(np.bincount(sequence_ids))
    token_offsets = lengths_to_offsets(sizes[packed_order])
    segment_ends = (
        token_offsets[1:] - token_offsets[sequence_offsets[sequence_ids]]
    ).astype(np.int32)

    num_sequences = len(sequence_offsets) - 1
    positions = np.arange(seq_length).astype(id_dtype)
    input_ids = np.full((num_sequences, seq_length), pad_id, id_dtype)
    position_ids = np.zeros((num_sequences, seq_length), id_dtype)
    for sequence_id, end, size, source_offset in zip(
        sequence_ids, segment_ends, sizes[packed_order], offsets[packed_order]
    ):
        input_ids[sequence_id, end - size : end] = token_ids[
            source_offset : source_offset + size
        ]
        position_ids[sequence_id, end - size : end] = positions[:size]

    row_indices = np.arange(num_sequences + 1)
    return pa.table(
        {
            "shard": pa.repeat(chunks["shard"][0], num_sequences),
            "sequence": row_indices[:-1].astype(np.int32),
            "n_tokens": segment_ends[sequence_offsets[1:] - 1],
            "doc_ids": to_list_array(
                chunks["doc_id"].take(packed_order).combine_chunks(), sequence_offsets
            ),
            "doc_offsets": to_list_array(
                chunks["offset"].take(packed_order).combine_chunks(), sequence_offsets
            ),
            "cu_seqlens": to_list_array(
                np.insert(segment_ends, sequence_offsets[:-1], 0),
                sequence_offsets + row_indices,
            ),
            "input_ids": to_binary_array(input_ids, row_indices * seq_length),
            "position_ids": to_binary_array(position_ids, row_indices * seq_length),
        }
    )
