"""Locate and load tokenizer files in the JSON format of the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from tokenizers import Tokenizer

from riskloom.errors import InputError

# The pattern that the byte-level pre-tokenizer uses to split text into words.
BYTE_LEVEL_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError("set TOKENIZER_DIR to the folder of the tokenizer files")
    return os.path.join(directory, name)


def read_definition(path: str) -> str:
    """Read a tokenizer file as JSON text. The file only needs to exist on the driver."""
    return Path(path).read_text(encoding="utf-8")


def get_or_build_on_worker[T](kwargs_bc: Broadcast, factory: Callable[..., T]) -> T:
    """Call ``factory`` with broadcast kwargs and cache the result for as long as the worker keeps the broadcast."""
    payload = kwargs_bc.value
    if "built" not in payload:
        payload["built"] = factory(**payload)
    return payload["built"]


def byte_alphabet() -> list[str]:
    """Return each byte's character in a byte-level vocabulary. Spaces and unprintable bytes map to U+0100 onward."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(placeholders)
        for byte in range(256)
    ]


def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Build a text-to-ids encoder that matches ``tokenizers``, without adding special tokens, truncating or padding."""
    tiktoken_encoding = _to_tiktoken_encoding(json.loads(definition))

    @cache
    def get_tokenizer():
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_with_tokenizers(text):
        return np.array(
            get_tokenizer().encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def encode_with_tiktoken(text):
        try:
            return tiktoken_encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex fails on runs of about a million whitespace characters.
            return encode_with_tokenizers(text)

    return encode_with_tiktoken if tiktoken_encoding else encode_with_tokenizers


def _to_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to ``tiktoken`` (same ids, 4x as fast), else ``None``."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_compatible = (
        model["type"] == "BPE"
        and definition["normalizer"] is None
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[key]
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip")
        )
        and all(
            model["vocab"].get("".join(pair)) == rank
            for rank, pair in enumerate(model["merges"], 256)
        )
    )
    if not is_compatible:
        return None
    char_to_byte = {character: byte for byte, character in enumerate(byte_alphabet())}
    token_ranks = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if rank < 256 + len(model["merges"])
    )
    return tiktoken.Encoding(
        "byte_level",
        pat_str=BYTE_LEVEL_WORD_PATTERN,
        mergeable_ranks={
            bytes(map(char_to_byte.get, token)): rank for token, rank in token_ranks
        },
        special_tokens={token["content"]: token["id"] for token in added_tokens},
    )
