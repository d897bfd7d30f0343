"""Test that operators that scan their input multiple times are deterministic under task retries."""

import random

import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_random_text
from tripmesh.llm import sharding
from tripmesh.llm.bpe import encode_documents
from tripmesh.llm.suffix_dedup import remove_duplicate_substrings

OPERATORS = {
    "bpe": lambda docs, ranks: encode_documents(docs, ranks, block_bytes=15_000),
    "bpe_with_a_crowded_block": lambda docs, ranks: encode_documents(
        docs, ranks, block_bytes=5_000
    ),
    "sharding": lambda docs, _: sharding.assign_shards(docs, sharding.HashRing(5)),
    "suffix_dedup": lambda docs, _: remove_duplicate_substrings(docs),
}


def inject_task_failures(docs):
    """Return the same rows from tasks that fail at the end of their first attempt and reverse row order on retry."""

    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            raise OSError("lost, as far as this test is concerned")
        for batch in reversed(list(batches)):
            yield batch.take(pa.array(range(len(batch))[::-1], pa.int64()))

    return docs.mapInArrow(fail_first_attempt, docs.schema)


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retries_do_not_change_results(spark, monkeypatch, ranks, operator):
    monkeypatch.setattr(sharding, "MIN_CELL_ROWS", 10)
    rng = random.Random(0)
    passage = make_random_text(rng, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{make_random_text(rng, 20)} {passage * (i % 2)}" for i in range(80)),
    ]
    docs = make_documents_df(spark, [*enumerate(texts), *[(999, passage)] * 40]).select(
        "doc_id", "text"
    )
    baseline_rows, retried_rows = (
        sorted(operator(input_df, ranks).collect())
        for input_df in (docs, inject_task_failures(docs))
    )
    assert len(baseline_rows) > len(texts) and retried_rows == baseline_rows
