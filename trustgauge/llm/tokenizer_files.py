"""Broadcast tokenizer files to executors."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

from trustgauge.llm.arrays import release_freed_memory

Built = TypeVar("Built")

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def make_worker_loader(
    spark: SparkSession,
    path: str | None,
    builders: Mapping[str, Callable[[bytes], Built]],
) -> Callable[[], Built]:
    """Return a loader for tasks that builds an object from the tokenizer file once per Python worker.

    The file's suffix selects the builder. The file is read on the driver and defaults to `DEFAULT_TOKENIZER` in
    `$TOKENIZER_DIR`.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.suffix not in builders:
        raise ValueError(
            f"expected the {' or '.join(builders)} file of a tokenizer, not {file.name}"
        )
    build = builders[file.suffix]
    broadcast = spark.sparkContext.broadcast({"definition": file.read_bytes()})

    def load() -> Built:
        # Each worker caches its copy of a broadcast value across tasks, until it runs a task that doesn't use it.
        worker_cache = broadcast.value
        if "built" not in worker_cache:
            worker_cache["built"] = _MemoryReleasingHolder(
                build(worker_cache["definition"])
            )
        return worker_cache["built"].value

    return load


class _MemoryReleasingHolder:
    """Wrapper that releases its value's memory to the OS when finalized, even if the value has reference cycles."""

    def __init__(self, value):
        self.value = value

    def __del__(self):
        del self.value
        gc.collect()
        release_freed_memory()
