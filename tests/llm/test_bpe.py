"""Tests for forced-boundary BPE, using the tokenizers library as the reference."""

import os
import random
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomledger.llm import bpe, queries
from roomledger.llm.tables import read_documents
from roomledger.llm.vocabulary import DEFAULT_TOKENIZER, load_vocabulary
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

TEXT_FRAGMENTS = [
    *"'stdmS1٣.é中😀 \n\t\r\x00\x1c\x85\xa0\u3000",
    " ",
    "re",
    "ve",
    "ll",
    "<|",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += ["a" * 30, "-" * 47]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def assert_matches_tokenizer(tokenizer, texts):
    encoded = bpe.Encoder(load_vocabulary()).encode(pa.array(texts)).to_pylist()
    for text, actual, expected in zip(
        texts,
        encoded,
        tokenizer.encode_batch(texts, add_special_tokens=False),
        strict=True,
    ):
        assert np.frombuffer(actual, "<u4").tolist() == expected.ids, ascii(text)


def expected_digests(tokenizer, doc_id, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    decoded = tokenizer.decode(ids, skip_special_tokens=False)
    return (
        doc_id,
        len(ids),
        sha256(np.array(ids, "<u4")).hexdigest(),
        sha256(decoded.encode()).hexdigest(),
    )


def test_encode_matches_reference_on_random_fragment_combinations(tokenizer):
    rng = random.Random(1)
    assert_matches_tokenizer(
        tokenizer,
        [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(20_000)
        ],
    )


def test_encode_matches_reference_across_unicode_planes(tokenizer):
    code_points = [
        cp
        for cp in [*range(0x3400), *range(0x3400, 0x110000, 53)]
        if not 0xD800 <= cp < 0xE000
    ]
    assert_matches_tokenizer(
        tokenizer, [f"a{chr(cp)}'s {chr(cp)}1" for cp in code_points]
    )


def test_tokens_do_not_span_forced_boundaries(tokenizer):
    text = "qxzjQwZ中文字符串 unbreakable naïveÖlçü"
    vocabulary = load_vocabulary()
    boundaries = np.flatnonzero(
        bpe.find_forced_boundaries(np.frombuffer(text.encode(), np.uint8), vocabulary)
    )
    lengths = (
        len(vocabulary.tokens[token_id].as_py())
        for token_id in tokenizer.encode(text).ids
    )
    assert len(boundaries) > 8
    assert set(boundaries) <= set(accumulate(lengths, initial=0))


def test_edge_case_texts_round_trip(spark, tokenizer):
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 2), 0]
    result = bpe.encode_with_digests(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS, ids)),
        load_vocabulary(),
    )
    assert set(collect_rows(result.drop("token_ids"))) == {
        expected_digests(tokenizer, *row) for row in zip(ids, EDGE_CASE_TEXTS)
    }
    assert bpe.encode_with_digests(
        make_documents(spark, []), load_vocabulary()
    ).isEmpty()


def test_encodes_corpus_without_shuffle(spark, tiny_dir, tokenizer):
    result = queries.token_digests(spark, tiny_dir)
    documents = collect_rows(read_documents(spark, tiny_dir), "doc_id", "text")
    assert collect_rows(result) == [
        expected_digests(tokenizer, *row) for row in documents
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_decode_matches_reference_on_arbitrary_token_ids(spark, tokenizer):
    rng = random.Random(2)
    id_lists = [
        [],
        [50256, 99_999],
        *(rng.choices(range(400), k=6) for _ in range(500)),
    ]
    df = spark.createDataFrame(
        [(np.array(ids, "<u4").tobytes(),) for ids in id_lists] + [(None,)],
        "ids BINARY",
    )
    decoded = [
        text for (text,) in df.select(bpe.decode("ids", load_vocabulary())).collect()
    ]
    assert decoded == [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
    ]


def test_invalid_utf8_encodes_as_replacement_character(spark):
    invalid_utf8 = F.lit(b"a\xffb").cast("string")
    vocabulary = load_vocabulary()
    assert spark.range(1).select(
        bpe.decode(bpe.encode(invalid_utf8, vocabulary), vocabulary)
    ).first() == ("a\ufffdb",)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
