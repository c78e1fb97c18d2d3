"""Word tokenization. Throughout this package, a word is a run of characters other than ASCII whitespace."""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.arrays import CHUNK_BYTES

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def prepare_udf_text(text: Column | str) -> Column:
    """Apply ``sanitize_text`` to the input of a Python UDF.

    Spark's default Arrow batch size suits short rows. With full documents it would use hundreds of megabytes of
    off-heap memory per executor, so this also lowers it unless the session has already set it. Results are unaffected.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, 2 * CHUNK_BYTES)
    return sanitize_text(text)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words_column(text: Column | str) -> Column:
    """Split text into an ordered array of words. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


class EncodedWords(NamedTuple):
    """The words in a batch of texts, dictionary-encoded so each distinct spelling is processed only once."""

    spellings: pa.Array
    # For each word occurrence, in order: its index in ``spellings`` and the index of its source text.
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into dictionary-encoded words. The Arrow counterpart of ``split_words_column``, for use in tasks."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = tokens.value_parent_indices().to_numpy()
    is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return EncodedWords(
        encoded.dictionary, codes[is_nonempty], text_indices[is_nonempty]
    )
