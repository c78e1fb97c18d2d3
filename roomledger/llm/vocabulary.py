"""Reading a byte-level BPE tokenizer file into the arrays that encoding needs."""

import json
import os
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

OTHER, LETTER, NUMBER, SPACE = range(4)


@dataclass(frozen=True)
class Vocabulary:
    """What tasks need to know of a tokenizer. Its size depends on the tokenizer alone."""

    # The bytes of each id.
    tokens: pa.Array
    # The id of each single byte.
    byte_ids: np.ndarray
    # In order of rank, the two ids that each merge joins, as ``left << 32 | right``, and the id that it gives.
    merge_pairs: np.ndarray
    merge_results: np.ndarray
    # The tokens that are recognized as a whole wherever they are written.
    added: dict[bytes, int]
    # Whether two bytes are adjacent in any token, by ``256 * first + second``.
    joinable: np.ndarray
    # Whether each code point is a letter, a number, white space or something else.
    kinds: np.ndarray

    @property
    def id_bytes(self) -> int:
        """The narrowest usual width that holds every id."""
        return 2 if len(self.tokens) <= 2**16 else 4


@cache
def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE file of the ``tokenizers`` library, by default from the folder ``$TOKENIZER_DIR``.

    Only the application's own machine needs the file. Its truncation, padding and post-processor are not used, and
    a tokenizer with any other setting that changes ids is refused.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    config = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(config):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")
    ids = config["model"]["vocab"]
    alphabet = _build_byte_alphabet()
    byte_of = {character: byte for byte, character in enumerate(alphabet)}
    added = {token["content"].encode(): token["id"] for token in config["added_tokens"]}
    whole = {number: token for token, number in added.items()}
    merged = {
        number: bytes(map(byte_of.get, token))
        for token, number in ids.items()
        if number not in whole
    }
    joinable = np.zeros(2**16, bool)
    joinable[
        [
            256 * first + second
            for token in merged.values()
            for first, second in pairwise(token)
        ]
    ] = True
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = {ids[left] << 32 | ids[right]: ids[left + right] for left, right in pairs}
    tokens = merged | whole
    return Vocabulary(
        tokens=pa.array([tokens.get(number, b"") for number in range(max(tokens) + 1)]),
        byte_ids=np.array([ids[character] for character in alphabet]),
        merge_pairs=np.fromiter(merges.keys(), np.int64),
        merge_results=np.fromiter(merges.values(), np.int64),
        added=added,
        joinable=joinable,
        kinds=_build_character_classes(),
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    splitter = config.get("pre_tokenizer") or {}
    extras = [
        config.get("normalizer"),
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
    ]
    extras += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    extras += [
        token.get(option)
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model.get("type") == "BPE"
        and splitter.get("type") == "ByteLevel"
        and not any(extras)
    )


def _build_byte_alphabet() -> list[str]:
    """How the file writes each byte: a visible one as itself, and the others as U+0100 and up."""
    hidden = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + hidden.index(byte) if byte in hidden else byte) for byte in range(256)
    ]


def _build_character_classes() -> np.ndarray:
    """The classes come from the tokenizer library's own regex engine, whose Unicode version is not Python's."""
    points = np.arange(0x110000, dtype="<u4")
    points[0xD800:0xE000] = 0
    characters = points.tobytes().decode("utf-32-le")
    kinds = np.full(len(points), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        finder = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        # Unicode keeps all of its letters, numbers and spaces in the first four planes.
        for plane in range(0, 4 * 2**16, 2**16):
            for _, (start, end) in finder.pre_tokenize_str(
                characters[plane : plane + 2**16]
            ):
                kinds[plane + start : plane + end] = kind
    return kinds
