"""Tokenize batches of texts using a per-worker word cache.

Arrow splits the texts and deduplicates their words. Python processes only the distinct words, and the tokenizer runs
only on cache misses.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trustgauge.llm.arrays import (
    lengths_to_offsets,
    release_freed_memory,
    is_run_start,
    unpack_binary,
    iter_utf8_bytes,
)

Additive = TypeVar("Additive", int, bytes)

_BYTES_AT_ONCE = 4 << 20
_WORD_CACHE_SIZE = 690_000
_MAX_CACHED_WORD_LENGTH = 64

# Normalisers that process each character, with its combining marks, independently.
_LOCAL_NORMALIZERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Pre-tokenizers that split on all whitespace and discard it.
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalise `text` and split it into the pre-tokens passed to the tokenizer's model."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    text = text if normalizer is None else normalizer.normalize_str(text)
    return (
        [text]
        if pre_tokenizer is None
        else [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
    )


def make_text_mapper(
    tokenizer: Tokenizer,
    map_passage: Callable[[bytes], Additive],
    map_pre_token: Callable[[str], Additive],
) -> Callable[[pa.Array], Iterator[Additive]]:
    """Return a function that computes `map_passage` for each text, caching by word if the tokenizer allows it."""
    if _supports_word_caching(tokenizer.to_str()):
        return _WordLevelMapper(tokenizer, map_passage, map_pre_token).of_texts
    return lambda texts: map(map_passage, iter_utf8_bytes(texts))


class _WordLevelMapper:
    """Maps each word of a text and sums or concatenates the results.

    The library's pre-tokenization is more expensive than merging. Most uncached words are a stem of Latin-1 letters plus
    trailing punctuation, so each such character's normalised form is precomputed and those stems skip pre-tokenization.
    """

    def __init__(
        self, tokenizer: Tokenizer, map_passage: Callable, map_pre_token: Callable
    ):
        char_map = _build_latin1_char_map(tokenizer)
        self._marks = "".join(
            char
            for char in string.punctuation
            if pre_tokenize(tokenizer, f"a{char}")[:1] == ["a"]
        )
        # The space only keeps the regex character class non-empty; words never contain one.
        self._stem = f"[ {''.join(rf'\x{ord(char):02x}' for char in char_map)}]+"
        is_stem = re.compile(self._stem).fullmatch
        translation_table = str.maketrans(char_map)

        def map_part(part: bytes) -> Additive:
            text = part.decode(errors="replace")
            return (
                map_pre_token(text.translate(translation_table))
                if is_stem(text)
                else map_passage(part)
            )

        self._parts = WordCache(map_part)
        self._type = (
            pa.int64() if isinstance(map_passage(b""), int) else pa.large_binary()
        )

    def of_texts(self, texts: pa.Array) -> Iterator[Additive]:
        texts = texts.cast(pa.large_string()).fill_null("")
        byte_offsets = lengths_to_offsets(pc.binary_length(texts))[:-1]
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(byte_offsets // _BYTES_AT_ONCE)), len(texts)]
        ):
            results = self._of_slice(texts[start:stop])
            release_freed_memory()
            yield from results

    def _of_slice(self, texts: pa.Array) -> list[Additive]:
        words, offsets = _dictionary_encode_words(texts)
        return _reduce_by_offsets(
            self._of_words(words.dictionary).take(words.indices), offsets
        ).to_pylist()

    def _of_words(self, words: pa.Array) -> pa.Array:
        data, offsets = unpack_binary(words, np.uint8)
        stems = pc.ascii_rtrim(words, self._marks)
        has_latin1_stem = pc.match_substring_regex(stems, f"^{self._stem}$").to_numpy(
            zero_copy_only=False
        )
        part_offsets = np.repeat(offsets, 2)[:-1]
        part_offsets[1::2] = np.where(
            has_latin1_stem,
            offsets[:-1] + pc.binary_length(stems).to_numpy(),
            offsets[1:],
        )
        parts = _to_binary_array(data, part_offsets).dictionary_encode()
        results = pa.array(
            map(
                self._parts.__getitem__, parts.dictionary.to_numpy(zero_copy_only=False)
            ),
            self._type,
        )
        return _reduce_by_offsets(
            results.take(parts.indices), np.arange(0, len(part_offsets), 2)
        )


def _build_latin1_char_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map Latin-1 characters to their pre-tokenized form, except those that split a word or start a special token."""
    special_start_chars = {
        token.content[0] for token in tokenizer.get_added_tokens_decoder().values()
    }
    char_map = {}
    for char in set(map(chr, range(0x100))) - special_start_chars:
        normalised = "".join(pre_tokenize(tokenizer, char))
        if normalised and pre_tokenize(tokenizer, f"a{char}a") == [f"a{normalised}a"]:
            char_map[char] = normalised
    return char_map


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words of all texts as one dictionary-encoded array, along with each text's offset into it."""
    words = pc.ascii_split_whitespace(texts)
    return words.flatten().dictionary_encode(), words.offsets.to_numpy()


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _reduce_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Reduce each segment delimited by `offsets`, summing integers or concatenating bytes."""
    if pa.types.is_integer(values.type):
        return pa.array(np.diff(lengths_to_offsets(values)[offsets]))
    data, byte_offsets = unpack_binary(values, np.uint8)
    return _to_binary_array(data, byte_offsets[offsets])


def _supports_word_caching(definition: str) -> bool:
    """Return whether tokenizing word by word is known to match tokenizing the full text, making caching safe."""
    config = json.loads(definition)

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            config[stage].get(sequence_key, [config[stage]])
            if config.get(stage)
            else []
        )

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step["type"] in _LOCAL_NORMALIZERS or step == _COLLAPSE_SPACES
            for step in normalizers
        )
        and any(step in _WORD_SPLITTERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


class WordCache(dict):
    """A bounded cache of `compute` results, keyed by word.

    When full, it evicts the newer half of its entries, since frequent words tend to appear early.
    """

    def __init__(self, compute: Callable, capacity: int = _WORD_CACHE_SIZE):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, word):
        value = self._compute(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(len(self) // 2):
                    self.popitem()
            self[word] = value
        return value
