"""Test that Python worker memory stays bounded and is released between jobs."""

import gc
import mmap
import random
import weakref
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.corpora import documents, prose
from tests.support import column
from trustgauge.llm import arrays
from trustgauge.llm.packing import Encoder, pack_documents
from trustgauge.llm.token_counts import TokenCounter
from trustgauge.llm.tokenizer_files import make_worker_loader

MB = 1 << 20


def get_rss_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


@pytest.mark.parametrize("builder", [Encoder, TokenCounter])
def test_tokenizer_is_freed_without_gc_when_loader_is_deleted(spark, builder):
    load_tokenizer = make_worker_loader(spark, None, {".json": builder})
    tokenizer_ref = weakref.ref(load_tokenizer())
    assert load_tokenizer() is tokenizer_ref()
    gc.disable()
    try:
        del load_tokenizer
        assert tokenizer_ref() is None
    finally:
        gc.enable()


def test_tokenization_releases_unused_arrow_memory(spark):
    load_encoder = make_worker_loader(spark, None, {".json": Encoder})
    texts = pa.array([prose(random.Random(21), 1000)] * 1200)
    assert sum(1 for _ in load_encoder().encode(texts)) == len(texts)
    rss_before = get_rss_bytes()
    pa.default_memory_pool().release_unused()
    assert rss_before - get_rss_bytes() < 10 * MB


def test_releases_freed_memory_from_fragmented_heap():
    blocks = [b"x" * (MB // 16) for _ in range(1024)]
    del blocks[::2]
    rss_before = get_rss_bytes()
    arrays.release_freed_memory()
    assert rss_before - get_rss_bytes() > 20 * MB


def test_packing_limits_batch_size_and_preserves_session_config(spark, monkeypatch):
    class BatchSizeEncoder:
        def __init__(self, tokenizer_json):
            pass

        def encode(self, texts):
            return [texts.nbytes.to_bytes(4, "little")] * len(texts)

    monkeypatch.setattr("trustgauge.llm.packing.Encoder", BatchSizeEncoder)
    original_conf = spark.conf.getAll
    chunks_df = pack_documents(documents(spark, ["word " * 20_000] * 120))
    batch_sizes = [
        int.from_bytes(ids[:4], "little") for ids in column(chunks_df, "ids")
    ]
    assert len(batch_sizes) == 120 and max(batch_sizes) < 2 * MB
    assert spark.conf.getAll == original_conf
