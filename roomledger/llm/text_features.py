"""Feature extraction for the quality classifier: structural text statistics and a hashed bag of words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from roomledger.llm.arrays import (
    count_distinct_pairs,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from roomledger.llm.words import EncodedWords, split_words

HASH_BUCKETS = 2**15
# ``hashed`` and ``values`` hold the indices and values of a text's sparse word vector.
FEATURES_SCHEMA = "statistics ARRAY<FLOAT>, hashed ARRAY<SMALLINT>, values ARRAY<FLOAT>"


def extract_text_features(texts: pa.Array) -> pa.StructArray:
    """Featurize each full text as ``FEATURES_SCHEMA``. Word vectors are L2-normalized so texts have equal weight."""
    words = split_words(texts)
    lowercase_words = (
        pc.utf8_lower(words.spellings).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    buckets = (
        np.fromiter(map(xxh64_intdigest, lowercase_words), np.uint64) % HASH_BUCKETS
    ).astype(np.int64)
    text_indices, feature_indices, counts = count_distinct_pairs(
        words.owners, buckets[words.codes]
    )
    values = np.sqrt(counts / np.bincount(words.owners)[text_indices])
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    statistics = _compute_text_statistics(texts, words)
    columns = {
        "statistics": to_list_array(
            statistics.ravel(), np.arange(len(texts) + 1) * statistics.shape[1]
        ),
        "hashed": to_list_array(feature_indices.astype(np.int16), offsets),
        "values": to_list_array(values.astype(np.float32), offsets),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _compute_text_statistics(texts: pa.Array, words: EncodedWords) -> np.ndarray:
    n_texts = len(texts)
    text_indices, codes, word_counts = count_distinct_pairs(words.owners, words.codes)
    n_words = np.bincount(words.owners, minlength=n_texts)
    data, offsets = flatten_bytes(words.spellings)

    def per_word(totals: np.ndarray) -> np.ndarray:
        return totals / n_words.clip(min=1)

    def mean(spelling_values: pa.Array | np.ndarray) -> np.ndarray:
        return per_word(
            np.bincount(
                text_indices, np.asarray(spelling_values)[codes] * word_counts, n_texts
            )
        )

    def contains_any(characters: bytes) -> np.ndarray:
        return (
            np.diff(
                lengths_to_offsets(np.isin(data, list(characters), kind="table"))[
                    offsets
                ]
            )
            > 0
        )

    is_consecutive_repeat = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    max_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_word_counts, text_indices, word_counts)
    lines = pc.split_pattern(texts, "\n")
    n_lines = pc.list_value_length(lines).to_numpy()
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()
    distinct_line_text_indices = count_distinct_pairs(
        lines.value_parent_indices().to_numpy(), line_codes
    )[0]
    statistics = [
        np.log1p(n_words),
        np.log1p(n_words / n_lines),
        np.log1p(mean(pc.utf8_length(words.spellings))),
        np.bincount(distinct_line_text_indices, minlength=n_texts) / n_lines,
        per_word(np.bincount(text_indices, minlength=n_texts)),
        per_word(max_word_counts),
        per_word(
            np.bincount(words.owners[1:][is_consecutive_repeat], minlength=n_texts)
        ),
        mean(pc.utf8_is_alpha(words.spellings)),
        mean(pc.utf8_is_lower(words.spellings)),
        mean(pc.utf8_is_title(words.spellings)),
        mean(pc.utf8_is_upper(words.spellings)),
        mean(contains_any(b"0123456789")),
        mean(contains_any(b".")),
        mean(contains_any(b",;:")),
        mean(contains_any(b"!?")),
        mean(contains_any(b"#$%&*+<=>@[\\]^_{|}~")),
    ]
    return np.column_stack(statistics).astype(np.float32)
