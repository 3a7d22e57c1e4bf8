"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library.

For plain byte-level BPE, the vocabulary is also loaded into ``tiktoken``, which produces the same ids
several times faster. Texts on which the two could disagree fall back to ``tokenizers``.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from wardledger.llm.arrays import as_numpy, list_array, lengths_to_offsets, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Pre-tokenization pattern that byte-level BPE uses to split text into words before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters outside stable Unicode ranges, which regex engines may classify differently. Stable ranges: Latin,
# Greek, Cyrillic, punctuation, symbols, kana, the original Han and Hangul, full-width forms and emoticons.
UNSAFE_CHARACTER_PATTERN = (
    r"[^\x00-\x{52F}\x{1E00}-\x{27FF}\x{3000}-\x{30FF}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}"
    r"\x{FF01}-\x{FF5E}\x{1F300}-\x{1F64F}]"
)
# An all-whitespace or whitespace-free block of this size may be part of a very long word, which slows tiktoken.
BLOCK_BYTES = 1024


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to `DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Encodes texts with the given tokenizer definition, without truncating or adding special tokens."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._fast = _as_tiktoken(config)

    @cached_property
    def _exact(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.array(
            [
                len(self._fast.decode_single_token_bytes(token))
                for token in range(self._fast.n_vocab)
            ]
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the uint32 token ids of each text. A null text yields an empty array."""
        texts = texts.fill_null("")
        fast_path_mask = _is_tiktoken_safe(texts, self._added) & (
            self._fast is not None
        )
        fast_path_ids = self._encode_by_word(texts.filter(fast_path_mask))
        for text, use_fast_path in zip(texts, fast_path_mask):
            if use_fast_path:
                yield next(fast_path_ids)
            else:
                yield np.array(
                    self._exact.encode(text.as_py(), add_special_tokens=False).ids,
                    np.uint32,
                )

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Encode each distinct word once. A space after a visible character always starts a new token."""
        encode = partial(self._fast.encode_to_numpy, disallowed_special=())
        data, offsets = utf8_bytes(texts)
        splits = (
            np.flatnonzero(
                (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] < 0x7F)
            )
            + 1
        )
        bounds = splits if len(splits) else np.zeros(1, np.int64)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        dict_bytes, dict_offsets = utf8_bytes(words.dictionary)
        ids = encode(dict_bytes.tobytes().decode())
        dict_tokens = list_array(
            ids,
            np.diff(
                np.searchsorted(
                    lengths_to_offsets(self._token_bytes[ids]), dict_offsets
                )
            ),
        )
        word_tokens = dict_tokens.take(words.indices)
        ids = as_numpy(word_tokens.values)
        token_offsets = as_numpy(word_tokens.offsets)

        # Words that cross a text boundary are invalid, so encode each text's head and tail separately.
        lows = np.searchsorted(splits, offsets[:-1], "right")
        highs = np.searchsorted(splits, offsets[1:]) - 1
        for start, end, low, high in zip(offsets, offsets[1:], lows, highs):
            if low > high:
                yield encode(data[start:end].tobytes().decode())
            else:
                head, tail = (
                    encode(part.tobytes().decode())
                    for part in (data[start : splits[low]], data[splits[high] : end])
                )
                yield np.concatenate(
                    [head, ids[token_offsets[low] : token_offsets[high]], tail]
                )


def _is_tiktoken_safe(texts: pa.Array, added_tokens: list[str]) -> np.ndarray:
    """Flag texts that contain no unsafe characters, added tokens or very long words."""
    data, offsets = utf8_bytes(texts)
    # Most texts can skip the regex search because they have no code points beyond Cyrillic.
    needs_check = (
        np.maximum.reduceat(np.append(data, np.uint8(0)), offsets[:-1])
        >= "\u0500".encode()[0]
    )
    batch_bytes = data.tobytes()
    needs_check |= any(token.encode() in batch_bytes for token in added_tokens)
    unsafe_pattern = "|".join([UNSAFE_CHARACTER_PATTERN, *map(re.escape, added_tokens)])
    is_safe = ~needs_check
    is_safe[needs_check] = ~as_numpy(
        pc.match_substring_regex(texts.filter(needs_check), unsafe_pattern)
    )
    blocks = data[: len(data) - len(data) % BLOCK_BYTES].reshape(-1, BLOCK_BYTES)
    long_word_blocks = np.flatnonzero(
        (blocks.min(axis=1) > ord(" ")) | (blocks.max(axis=1) <= ord(" "))
    )
    is_safe[
        np.searchsorted(offsets, long_word_blocks * BLOCK_BYTES, side="right") - 1
    ] = False
    return is_safe


def _as_tiktoken(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE tokenizer with ids in merge order to tiktoken. Return None for others."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "byte_fallback",
    )
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        return None
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if [model["vocab"].get(token) for token in merged_tokens] != list(
        range(256, 256 + len(merged_tokens))
    ):
        return None
    # The file stores printable bytes as is and maps the other bytes to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    unicode_to_byte = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merged_tokens)
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
