"""Test token counting and sequence packing against the reference tokenizer libraries."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import column, collect_as_dict, records
from trustgauge.llm.packing import (
    Encoder,
    PackingConfig,
    DocumentChunk,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from trustgauge.llm.token_counts import (
    SentencePieceCounter,
    TokenCounter,
    count_merges,
    with_token_counts,
)
from trustgauge.llm.tokenizer_files import DEFAULT_TOKENIZER
from trustgauge.llm.word_memo import WordCache

SPECIAL_TEXTS = [
    "<|endoftext|>",
    "a<|startoftext|>b <|endoftext|><|endoftext|> <|ENDOFTEXT|>",
    "it's 1984, we'LL see",
]
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=DEFAULT_TOKENIZER):
    if name == SENTENCEPIECE_MODEL:
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode(
            [text or "" for text in texts]
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_to_ids(encoder, texts):
    return [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]


@pytest.fixture(scope="module")
def three_ways():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokenizer_json = tokenizer.to_str().encode()
    return tokenizer, TokenCounter(tokenizer_json), Encoder(tokenizer_json)


@pytest.fixture(scope="module")
def sentence_pieces():
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    return tokenizer, SentencePieceCounter(tokenizer.serialized_model_proto())


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.text()
        | st.sampled_from([*" \n▁7é🙂", " " * 7, "<s>", "<0x0A>", "the", "ing"])
    ).map("".join)
)
def test_token_counts_match_sentencepiece(sentence_pieces, text):
    tokenizer, counter = sentence_pieces
    assert list(counter.count(pa.array([text]))) == [len(tokenizer.encode(text))]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.text() | st.sampled_from([*SPECIAL_TEXTS, *" \n'sA.,!7\u0301", "'re", "the"])
    ).map("".join)
)
def test_token_counts_and_ids_match_reference(three_ways, text):
    tokenizer, counter, encoder = three_ways
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert list(counter.count(pa.array([text]))) == [len(ids)]
    assert encode_to_ids(encoder, pa.array([text])) == [ids]


def test_tokenization_matches_reference_for_all_latin1_pairs(three_ways):
    tokenizer, counter, encoder = three_ways
    for first_char in map(chr, range(0x100)):
        text = " ".join(
            f"It{first_char}{second_char}" for second_char in map(chr, range(0x100))
        )
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert list(counter.count(pa.array([text]))) == [len(ids)]
        assert encode_to_ids(encoder, pa.array([text])) == [ids]


@pytest.mark.parametrize("bytes_at_once", [1, 300, 1 << 20])
@pytest.mark.parametrize(
    "texts",
    [[], [None, ""], [*EDGE_CASE_TEXTS, *SPECIAL_TEXTS, " a, a.. ,a ", "é! €. "] * 2],
)
def test_tokenization_is_independent_of_batch_slicing(
    three_ways, monkeypatch, texts, bytes_at_once
):
    monkeypatch.setattr("trustgauge.llm.word_memo._BYTES_AT_ONCE", bytes_at_once)
    _, counter, encoder = three_ways
    batch = pa.array(["sliced off", *texts], pa.string())[1:]
    ids = reference_token_ids(texts)
    assert encode_to_ids(encoder, batch) == ids
    assert list(counter.count(batch)) == list(map(len, ids))


def test_invalid_utf8_is_decoded_as_replacement_characters(three_ways):
    _, counter, encoder = three_ways
    # Synthetic input with deliberately invalid UTF-8.
    text = b"caf\xc3. \xff\xfe, fine"
    batch = pa.array([text]).view(pa.string())
    ids = reference_token_ids([text.decode(errors="replace")])
    assert encode_to_ids(encoder, batch) == ids
    assert list(counter.count(batch)) == [len(ids[0])]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges([], {}) == 0


def test_word_cache_stays_within_capacity():
    cache = WordCache(len, capacity=10)
    assert [cache["x" * size] for size in range(200)] == list(range(200)) and len(
        cache
    ) <= 10


@pytest.mark.parametrize(
    "name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json", SENTENCEPIECE_MODEL]
)
def test_with_token_counts_matches_reference(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *SPECIAL_TEXTS,
        prose(random.Random(14), 20_000),
        "ab" * 20_000,
    ]
    counts_df = with_token_counts(
        with_conflicting_columns(documents(spark, texts)), get_tokenizer_path(name)
    )
    assert collect_as_dict(counts_df, "doc_id", "n_tokens") == dict(
        enumerate(map(len, reference_token_ids(texts, name)))
    )


def test_best_fit_selects_tightest_bin_and_emits_fullest():
    def pack_lengths(lengths, max_padding):
        chunks = [
            DocumentChunk(doc_id, 0, length, bytes(4 * length))
            for doc_id, length in enumerate(lengths)
        ]
        return [
            [chunk.length for chunk in sequence.pieces]
            for sequence in pack_best_fit(chunks, PackingConfig(10, 2, max_padding))
        ]

    assert pack_lengths([5, 7, 2, 6], max_padding=1) == [[7, 2], [6], [5]]
    assert pack_lengths([5, 7, 2, 6], max_padding=0) == [[7, 2, 1], [5, 5]]
    assert pack_lengths([23, 7], max_padding=0) == [[10], [10], [3, 7]]


@pytest.mark.parametrize(
    ("name", "packing"),
    [
        (DEFAULT_TOKENIZER, PackingConfig()),
        (
            DEFAULT_TOKENIZER,
            PackingConfig(64, open_windows=3, max_padding=2, merged_at_once=2),
        ),
        (SENTENCEPIECE_MODEL, PackingConfig()),
    ],
)
def test_packing_is_lossless_with_bounded_padding(spark, name, packing):
    rng = random.Random(15)
    texts = (
        [prose(rng, rng.choice([3, 30, 300])) for _ in range(150)]
        + EDGE_CASE_TEXTS
        + SPECIAL_TEXTS
        + [prose(rng, 5000)]
    )
    docs_df = with_conflicting_columns(documents(spark, texts)).repartition(5)
    chunks_df = pack_documents(docs_df, get_tokenizer_path(name), packing=packing)

    by_document = defaultdict(bytes)
    by_sequence = defaultdict(bytes)
    for chunk in sorted(rows := records(chunks_df), key=lambda row: row["start"]):
        assert (4 * chunk["start"], 4 * chunk["length"]) == (
            len(by_document[chunk["doc_id"]]),
            len(chunk["ids"]),
        )
        by_document[chunk["doc_id"]] += chunk["ids"]
    assert by_document == {
        n: np.array([*ids, 1], "<u4").tobytes()
        for n, ids in enumerate(reference_token_ids(texts, name))
    }

    for chunk in sorted(rows, key=lambda row: row["offset"]):
        assert 4 * chunk["offset"] == len(by_sequence[chunk["sequence_id"]])
        assert 4 * chunk["doc_tokens"] == len(by_document[chunk["doc_id"]])
        by_sequence[chunk["sequence_id"]] += chunk["ids"]
    padding_lengths = sorted(
        packing.sequence_length - len(ids) // 4 for ids in by_sequence.values()
    )
    assert padding_lengths[0] >= 0 and padding_lengths[-2] <= packing.max_padding
    assert (
        collect_as_dict(assemble_sequences(chunks_df), "sequence_id", "ids")
        == by_sequence
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match=r"\.json or \.model"):
        with_token_counts(
            documents(spark, []), get_tokenizer_path("byte_bpe_50k.tiktoken")
        )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    assert column(
        pack_documents(documents(spark, [(1, "a"), (1, "a"), (None, None)])), "doc_id"
    ) == [None, 1, 1]
    assert (
        pack_documents(documents(spark, [])).count()
        == with_token_counts(documents(spark, [])).count()
        == 0
    )
