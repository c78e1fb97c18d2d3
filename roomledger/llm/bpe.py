"""Byte-level BPE by forced-boundary splitting.

Every merge produces a vocabulary token, so two bytes that are never adjacent within a token always end up in
different tokens. Such a pair is a forced boundary. Texts are split there and at the pre-tokenizer's word boundaries,
each distinct fragment is merged once, and the fragments' ids are concatenated. No shuffle is required.

Token ids are packed into binary values as little-endian unsigned integers, which is much cheaper than using arrays.
"""

import heapq
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.arrays import (
    to_binary_array,
    chunk_slices,
    flatten_bytes,
    lengths_to_offsets,
)
from roomledger.llm.vocabulary import SPACE, Vocabulary
from roomledger.llm.words import sanitize_text, prepare_udf_text

# Suffixes that byte-level tokenizers split off together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Fragments up to this many bytes use the vectorized merge; longer ones are merged individually.
_SHORT_BYTES = 48


def encode(text: Column | str, vocabulary: Vocabulary, id_bytes: int = 4) -> Column:
    """Encode text as token ids of ``id_bytes`` bytes each, matching ``tokenizers`` without adding special tokens.

    Null or empty text produces no ids. An added token that appears in the text is encoded as a single id.
    """
    if id_bytes < vocabulary.id_bytes:
        raise ValueError(
            f"The ids of this vocabulary need {vocabulary.id_bytes} bytes."
        )

    @F.arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary, id_bytes)
        return (
            encoder.encode(texts[chunk])
            for texts in batches
            for chunk in chunk_slices(texts)
        )

    return token_ids(prepare_udf_text(text))


def decode(
    token_ids: Column | str, vocabulary: Vocabulary, id_bytes: int = 4
) -> Column:
    """Decode the output of ``encode`` back to text, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def text_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _decode_to_bytes(ids[chunk], tokens, id_bytes)
            for ids in batches
            for chunk in chunk_slices(ids)
        )

    return sanitize_text(text_bytes(token_ids).cast("string"))


def encode_with_digests(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens`` and 32-bit ``token_ids``, with digests for auditing.

    ``ids_sha256`` is the digest of the ids, and ``decoded_sha256`` is the digest of the decoded text.
    """

    # Encode and decode in one UDF, because a second UDF would start a second Python worker per task.
    @F.arrow_udf("ids BINARY, decoded BINARY")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for ids in (
            encoder.encode(texts[chunk])
            for texts in batches
            for chunk in chunk_slices(texts)
        ):
            yield pa.StructArray.from_arrays(
                [ids, _decode_to_bytes(ids, vocabulary.tokens, 4)], ["ids", "decoded"]
            )

    return documents.select(
        "doc_id", encode_and_decode(prepare_udf_text("text")).alias("trip")
    ).select(
        "doc_id",
        F.expr("octet_length(trip.ids) DIV 4 AS n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        F.col("trip.ids").alias("token_ids"),
    )


class Encoder:
    """Per-task BPE encoder used by ``encode``."""

    def __init__(self, vocabulary: Vocabulary, id_bytes: int = 4) -> None:
        self._vocabulary = vocabulary
        self._id_type = f"<u{id_bytes}"
        self._ranks = pd.Index(vocabulary.merge_pairs)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Split the texts into fragments, merge each distinct fragment, and concatenate the ids per text."""
        data, offsets = flatten_bytes(texts)
        added_spans = _find_added_token_spans(data.tobytes(), offsets, self._vocabulary)
        segment_edges = np.zeros(len(data) + 1, bool)
        segment_edges[offsets] = segment_edges[added_spans] = True
        splits = find_forced_boundaries(data, self._vocabulary) | _find_word_boundaries(
            data, segment_edges, self._vocabulary
        )
        for start, end in added_spans:
            splits[start + 1 : end] = False
        fragment_offsets = np.flatnonzero(splits)
        fragments = pc.dictionary_encode(to_binary_array(data, fragment_offsets))
        encoded = self._merge(fragments.dictionary).take(fragments.indices)
        return _concatenate(encoded, np.searchsorted(fragment_offsets, offsets))

    def _merge(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's token ids, applying the lowest-rank merge first and the leftmost on ties."""
        data, offsets = flatten_bytes(fragments)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Each fragment's ids are written starting at its byte offset. Unused slots remain -1.
        unmerged = self._vocabulary.byte_ids[data]
        merged = np.full(len(data), -1)
        for token, token_id in self._vocabulary.added.items():
            if (fragment_idx := pc.index(fragments, token).as_py()) >= 0:
                merged[starts[fragment_idx]], lengths[fragment_idx] = token_id, 0
        for fragment_idx in np.flatnonzero(lengths > _SHORT_BYTES):
            ids = self._merge_long(
                unmerged[offsets[fragment_idx] : offsets[fragment_idx + 1]].tolist()
            )
            merged[starts[fragment_idx] : starts[fragment_idx] + len(ids)] = ids

        # Batch equal-length fragments into a matrix. A merge shortens a row by one, moving it to the next batch.
        row_starts, rows = starts[:0], unmerged[:0]
        for length in range(_SHORT_BYTES, 0, -1):
            columns = np.arange(length)
            new_starts = starts[lengths == length]
            row_starts = np.append(row_starts, new_starts)
            rows = np.append(rows, unmerged[new_starts[:, None] + columns]).reshape(
                -1, length
            )
            has_merge, shortened = self._merge_once(rows)
            merged[row_starts[~has_merge, None] + columns] = rows[~has_merge]
            row_starts = row_starts[has_merge]
            rows = shortened
        return to_binary_array(
            merged[merged >= 0].astype(self._id_type),
            lengths_to_offsets(merged >= 0)[offsets],
        )

    def _merge_once(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the rows with a mergeable pair, and those rows' flattened ids after one merge."""
        if rows.shape[1] == 1:
            return np.zeros(len(rows), bool), rows[:0]
        pairs = rows[:, :-1] << 32 | rows[:, 1:]
        ranks = self._ranks.get_indexer(pairs.ravel()).reshape(pairs.shape)
        # Unmergeable pairs have rank -1, which becomes the maximum value when viewed as unsigned.
        best_pos = ranks.view(np.uint64).argmin(axis=1)
        best_rank = ranks[np.arange(len(rows)), best_pos]
        has_merge = best_rank >= 0
        ids = rows[has_merge].ravel()
        left_idx = np.arange(has_merge.sum()) * rows.shape[1] + best_pos[has_merge]
        ids[left_idx] = self._vocabulary.merge_results[best_rank[has_merge]]
        return has_merge, np.delete(ids, left_idx + 1)

    @cached_property
    def _merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        pairs = (divmod(pair, 2**32) for pair in self._vocabulary.merge_pairs.tolist())
        return dict(zip(pairs, enumerate(self._vocabulary.merge_results.tolist())))

    def _merge_long(self, unmerged: list[int]) -> list[int]:
        """Merge one fragment using a linked list and a heap, avoiding quadratic time on very long fragments."""
        ids = [*unmerged, None]
        get_merge = self._merges.get
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted(
            (merge, pos)
            for pos, pair in enumerate(pairwise(ids))
            if (merge := get_merge(pair))
        )
        while heap:
            merge, pos = heapq.heappop(heap)
            removed_pos = next_pos[pos]
            if get_merge((ids[pos], ids[removed_pos])) != merge:
                continue
            ids[pos], ids[removed_pos] = merge[1], None
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if merge := get_merge((ids[left], ids[right])):
                    heapq.heappush(heap, (merge, left))
        return [token_id for token_id in ids if token_id is not None]


def find_forced_boundaries(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return a mask of the byte boundaries that no token can span, including the start and end of ``data``."""
    forced = np.ones(len(data) + 1, bool)
    forced[1:-1] = ~vocabulary.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
    return forced


def _decode_to_bytes(encoded: pa.Array, tokens: pa.Array, id_bytes: int) -> pa.Array:
    data, offsets = flatten_bytes(encoded)
    ids = data.view(f"<u{id_bytes}")
    return _concatenate(
        tokens.take(pa.array(ids, mask=ids >= len(tokens))), offsets // id_bytes
    )


def _concatenate(parts: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values within each group delimited by ``group_offsets``."""
    data, offsets = flatten_bytes(parts)
    return to_binary_array(data, offsets[group_offsets])


def _find_added_token_spans(
    data: bytes, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True)))
    )
    text_spans = pairwise(offsets.tolist()) if vocabulary.added else []
    spans = [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_word_boundaries(
    data: np.ndarray, segment_edges: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return a mask of the pre-tokenization boundaries. No rule matches across ``segment_edges``.

    Text is split between letters, numbers, whitespace and other characters. The last whitespace character before
    non-whitespace is split off, or attached to what follows if it is a space. Contractions are separate pieces.
    """
    is_char_boundary = np.append((data & 0xC0) != 0x80, True)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_classes = vocabulary.kinds[code_points]
    is_edge = segment_edges[is_char_boundary]
    is_last_space = (
        (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE) & ~is_edge[1:-1]
    )
    splits = is_edge.copy()
    splits[1:-1] |= (char_classes[:-1] != char_classes[1:]) & (
        code_points[:-1] != ord(" ")
    )
    splits[:-2] |= is_last_space

    apostrophes = np.flatnonzero((code_points == ord("'")) & splits[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_edge[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        splits[matches + 1] = False
        splits[matches + 1 + len(suffix)] = True

    boundaries = np.zeros_like(segment_edges)
    boundaries[is_char_boundary] = splits
    return boundaries
