"""Tests that operators with task-local state produce the same results when failed tasks are retried."""

import random

import pytest
from pyspark import TaskContext

from tests.llm.corpora import documents, prose
from tests.support import assert_same_rows
from trustgauge.llm.common_lines import drop_common_lines
from trustgauge.llm.packing import pack_documents
from trustgauge.llm.repeated_passages import remove_repeated_passages
from trustgauge.runtime import materialize


@pytest.mark.parametrize(
    "operator", [drop_common_lines, pack_documents, remove_repeated_passages]
)
def test_task_failure_after_last_row_does_not_change_results(spark, operator):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")

    rng = random.Random(20)
    passages = [prose(rng, 40) for _ in range(4)]
    docs = materialize(
        documents(spark, [f"{prose(rng, 200)}\n{passages[i % 4]}" for i in range(38)])
    )
    assert_same_rows(
        operator(docs.mapInArrow(fail_at_end_of_first_attempt, docs.schema)),
        operator(docs),
    )
