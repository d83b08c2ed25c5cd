"""Test that results are unaffected by task retries and input partitioning."""

import pytest
from pyspark.sql.functions import desc

from tests.llm.support import make_documents, prose
from tests.test_resilience import inject_task_failures
from wellbook.llm.corpus import checkpoint_to_storage
from wellbook.llm.near_dedup import near_duplicate_classes
from wellbook.llm.substring_dedup import remove_repeated_words
from wellbook.llm.suffix_dedup import remove_repeated_bytes
from wellbook.storage.scratch import get_shared_folder


@pytest.mark.parametrize(
    "operator", [remove_repeated_bytes, remove_repeated_words, near_duplicate_classes]
)
def test_result_is_deterministic_under_task_retries_and_row_reordering(operator):
    docs = make_documents(
        (doc_id, f"{prose(90, doc_id % 7)} {prose(doc_id % 30, doc_id)}")
        for doc_id in range(60)
    )
    docs = checkpoint_to_storage(docs.select("doc_id", "text"))
    flaky_docs = inject_task_failures(
        docs.repartition(3, "text").sortWithinPartitions(desc("doc_id"))
    )
    assert sorted(operator(flaky_docs).collect()) == sorted(operator(docs).collect())


def test_checkpoints_are_written_to_shared_folder(spark):
    files = checkpoint_to_storage(spark.range(3).repartition(2)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )
