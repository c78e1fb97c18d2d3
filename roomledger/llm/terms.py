"""Term extraction: lowercase alphanumeric tokens, plus their prefixes, which act as stems to match word forms."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomledger.llm.arrays import (
    count_distinct_pairs,
    concat_index_ranges,
    to_list_array,
    lengths_to_offsets,
)
from roomledger.llm.words import split_words

STEM_LENGTHS = (4, 5, 6, 7)
# Appended to a whole word to distinguish it from a stem with the same spelling.
END_OF_WORD_MARKER = "."


def extract_terms(
    texts: pa.Array, fixed_vocabulary: pa.Array | None = None, most_forms: int = 1
) -> tuple[pa.Array, pa.Array]:
    """Return a vocabulary and, for each text, the sorted vocabulary indices of its terms.

    If ``fixed_vocabulary`` is given, out-of-vocabulary terms are dropped. Otherwise the vocabulary is built from all
    terms in the texts. A term is listed once per distinct word in the text that yields it, up to ``most_forms`` times.
    """
    words = split_words(texts)
    tokens = pc.ascii_split_whitespace(
        pc.replace_substring_regex(
            pc.utf8_lower(words.spellings), r"[^\pL\pM\pN]+", " "
        )
    )
    marked_tokens = pc.binary_join_element_wise(
        tokens.flatten(), END_OF_WORD_MARKER, ""
    )
    spelling_ids, lengths = (
        tokens.value_parent_indices().to_numpy(),
        pc.utf8_length(marked_tokens).to_numpy() - 1,
    )
    stems = (
        pc.utf8_slice_codeunits(marked_tokens.filter(lengths >= length), 0, length)
        for length in STEM_LENGTHS
    )
    terms = pa.concat_arrays([marked_tokens.filter(lengths >= 1), *stems])
    spelling_ids = np.concatenate(
        [spelling_ids[lengths >= length] for length in (1, *STEM_LENGTHS)]
    )

    vocabulary = terms.unique() if fixed_vocabulary is None else fixed_vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    spelling_ids, term_ids, _ = count_distinct_pairs(
        spelling_ids[term_ids >= 0], term_ids[term_ids >= 0]
    )
    term_counts = np.bincount(spelling_ids, minlength=len(words.spellings))
    has_terms = term_counts[words.codes] > 0
    text_indices, codes, _ = count_distinct_pairs(
        words.owners[has_terms], words.codes[has_terms]
    )
    text_term_ids = term_ids[
        concat_index_ranges(lengths_to_offsets(term_counts)[codes], term_counts[codes])
    ]
    text_indices, text_term_ids, form_counts = count_distinct_pairs(
        text_indices.repeat(term_counts[codes]), text_term_ids
    )
    text_indices, text_term_ids = (
        column.repeat(form_counts.clip(max=most_forms))
        for column in (text_indices, text_term_ids)
    )
    return vocabulary, to_list_array(
        text_term_ids.astype(np.int32),
        lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
    )
