"""Count byte-pair encoding (BPE) tokens without materializing them.

Each word starts as a linked list of symbols. The adjacent pair with the lowest merge rank is popped from a heap and
merged, until no ranked pairs remain. The token count is the initial number of symbols minus the number of merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trustgauge.llm.arrays import iter_utf8_bytes
from trustgauge.llm.tokenizer_files import make_worker_loader
from trustgauge.llm.word_memo import WordCache, make_text_mapper, pre_tokenize

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
_PRE_TOKEN_CACHE_SIZE = 170_000

# SentencePiece encodes a space as ▁, and each word includes its leading spaces.
_WORD_BOUNDARY = re.compile("(?<=[^▁])(?=▁)")
_PRIVATE_USE_CHARACTERS = "\U0010fffc\U0010fffd"


def count_merges(
    symbols: list[str | None], ranks: Mapping[tuple[str, str], float]
) -> int:
    """Apply BPE merges to `symbols` in place and return the merge count. Equal ranks merge left to right."""
    size = len(symbols)
    heap = [
        (rank, left)
        for left, rank in enumerate(map(ranks.get, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # None marks symbols removed by a merge, and is the sentinel for both ends of the list: index `size` and index -1.
    symbols.append(None)
    next_index = list(range(1, size + 2))
    prev_index = list(range(-1, size))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        num_merges += 1
        if (rank := ranks.get((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := ranks.get((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


class TokenCounter:
    """Token counter for the `tokenizers` JSON in `definition`. Uses the library only to normalise and split text."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        self._tokenizer = Tokenizer.from_buffer(definition)
        _validate_bpe_options(config)
        model = config["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._alphabet = {
            symbol
            for symbol in model["vocab"]
            if len(symbol.removesuffix(self._word_end)) == 1
        }

        special_tokens = sorted(
            (token["content"].encode() for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")
        self._pre_tokens = WordCache(self._count_pre_token, _PRE_TOKEN_CACHE_SIZE)
        self._of_texts = make_text_mapper(
            self._tokenizer, self._count_passage, self._count_pre_token
        )

    def count(self, texts: pa.Array) -> Iterator[int]:
        return self._of_texts(texts)

    def _count_passage(self, passage: bytes) -> int:
        segments = self._special.split(passage)
        return sum(map(self._count_ordinary, segments)) + len(segments) - 1

    def _count_ordinary(self, passage: bytes) -> int:
        return sum(
            map(
                self._pre_tokens.__getitem__,
                pre_tokenize(self._tokenizer, passage.decode(errors="replace")),
            )
        )

    def _count_pre_token(self, pre_token: str) -> int:
        symbols = list(
            filter(
                self._alphabet.__contains__,
                [*pre_token[:-1], pre_token[-1:] + self._word_end],
            )
        )
        return len(symbols) - count_merges(symbols, self._ranks)


class SentencePieceCounter:
    """Token counter for the SentencePiece model in `definition`. Counting uses the library only to normalise text.

    These models have no merge list. Adjacent symbols merge if they form a vocabulary piece, highest score first, and
    out-of-vocabulary characters count as one token per byte. The library doesn't expose the model type, so the
    constructor checks compatibility by comparing counts with the library's on the model's own vocabulary.
    """

    def __init__(self, definition: bytes):
        self._model = model = SentencePieceProcessor(model_proto=definition)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        )
        self._scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        self._ranks = {
            (piece[:i], piece[i:]): -score
            for piece, score in self._scores.items()
            for i in range(1, len(piece))
        }
        self._joins_words = any(map(_WORD_BOUNDARY.search, self._scores))
        self._words = WordCache(self._count_word)
        for sample in [*self._scores, _PRIVATE_USE_CHARACTERS]:
            if self._count_text(sample.encode()) != len(model.encode(sample)):
                raise ValueError(
                    "expected a byte-pair model with byte fallback and no user-defined symbols"
                )

    def count(self, texts: pa.Array) -> Iterator[int]:
        return map(self._count_text, iter_utf8_bytes(texts))

    def _count_text(self, text: bytes) -> int:
        normalised = self._model.normalize(text.decode(errors="replace"))
        return sum(
            map(
                self._words.__getitem__,
                [normalised] if self._joins_words else _WORD_BOUNDARY.split(normalised),
            )
        )

    def _count_word(self, word: str) -> int:
        symbols = list(word)
        num_merges = count_merges(symbols, self._ranks)
        extra_byte_tokens = sum(
            len(symbol.encode()) - 1
            for symbol in symbols
            if symbol and symbol not in self._scores
        )
        return len(word) + extra_byte_tokens - num_merges


def _validate_bpe_options(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    if model["type"] != "BPE":
        raise ValueError(f"expected a byte-pair model, not {model['type']}")
    token_options = [
        *_UNSUPPORTED_TOKEN_OPTIONS,
        *(["normalized"] if config["normalizer"] else []),
    ]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in token_options
        if any(token[option] for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(
            f"the tokenizer uses options that aren't supported: {', '.join(unsupported)}"
        )


def with_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None, output_col: str = "n_tokens"
) -> DataFrame:
    """Set `output_col` to the token count of the full `text` column, without a shuffle.

    `tokenizer_path` is a `tokenizers` .json or a SentencePiece .model file. BOS and EOS tokens are not counted. A special
    token's string inside a text counts as one token for `tokenizers` and as plain text for SentencePiece, matching each
    library. Null or empty text has zero tokens. Rows are counted independently and other columns are preserved.
    """
    get_counter = make_worker_loader(
        docs.sparkSession,
        tokenizer_path,
        {".json": TokenCounter, ".model": SentencePieceCounter},
    )

    @arrow_udf("BIGINT")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(get_counter().count(texts), pa.int64())

    return docs.withColumn(output_col, count_tokens("text"))
