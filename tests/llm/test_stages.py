"""Test the corpus curation stages, individually and as a pipeline."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, make_df, prose
from wellbook.llm import stages
from wellbook.llm.corpus import read_table, checkpoint_to_storage
from wellbook.llm.pii import find_personal_data

STAGE_FUNCTIONS = [stage for _, stage in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, docs):
    high_quality_df = docs.join(
        read_table(spark, sample_dir, "labels").filter("quality = 1"), "doc_id"
    )
    text = (
        high_quality_df.filter("n_chars between 2000 and 3000 and lang = 'en'")
        .sort("doc_id")
        .first()
        .text
    )
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    # Synthetic documents: spam, a near-duplicate, benchmark contamination and a fake email address.
    synthetic_texts = {
        9001: " ".join(f"{word}###" for word in text.split()),
        9002: f"{text} Postscript.",
        9003: f"{' '.join(text.split()[::2])} {benchmark_text}",
        9004: f"{' '.join(text.split()[::-1])} someone@example.org",
    }
    rows = [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in synthetic_texts.items()
    ]
    results = [docs.union(make_df(rows, docs.schema))]
    for stage in STAGE_FUNCTIONS:
        results.append(checkpoint_to_storage(stage(spark, results[-1], sample_dir)))

    remaining_ids = [
        {row.doc_id for row in result.filter("doc_id > 9000").collect()}
        for result in results
    ]
    assert remaining_ids[1:5] == [{9002, 9003, 9004}, {9003, 9004}, {9004}, {9004}]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert (
        high_quality_df.join(results[1], "doc_id", "left_anti").count()
        <= 0.01 * high_quality_df.count()
    )
    assert results[4].filter("doc_id = 9004").first().text.endswith(" [EMAIL]")
    assert results[4].filter("n_chars != length(text)").isEmpty()
    assert find_personal_data(results[4]).filter("size(spans) > 0").isEmpty()
    token_counts = Counter()
    for row in results[5].collect():
        token_counts[row.lang] += len(row.text.split())
    shares = {
        lang: count / token_counts.total() for lang, count in token_counts.items()
    }
    assert shares == pytest.approx(stages.LANGUAGE_WEIGHTS, abs=0.05)


def test_pipeline_removes_secrets_and_duplicates_except_upsampled_copies(
    spark, sample_dir, docs
):
    corpus = corpus_pipeline.run(spark, sample_dir)
    has_secret = col("text").contains('token = "')
    assert corpus.columns == [*docs.columns, "copy"]
    assert (
        corpus.select("text", "copy").distinct().count()
        == corpus.count()
        > docs.count() / 2
    )
    assert corpus.filter(has_secret).isEmpty() and not docs.filter(has_secret).isEmpty()


@pytest.mark.parametrize("stage", STAGE_FUNCTIONS)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, sample_dir, docs, stage
):
    rows = [
        (None,) * 5,
        (5000, "", None, None, None),
        *[(5001, "Twice.", "xx", "s", 6)] * 2,
    ]
    rows.append((5002, prose(100_000, 0), "en", "s", None))
    input_df = docs.filter("doc_id < 40").union(make_df(rows, docs.schema))
    conflicting_columns = [*CONFLICTING_COLUMNS, "key", "decision", "row", "copy"]
    input_df = input_df.withColumns(dict.fromkeys(conflicting_columns, lit("extra")))
    result = stage(spark, input_df, sample_dir)
    assert result.dtypes[: len(input_df.columns)] == input_df.dtypes
    assert {
        value for row in result.collect() for value in row[5 : len(input_df.columns)]
    } == {"extra"}
    assert stage(spark, input_df.limit(0), sample_dir).collect() == []
