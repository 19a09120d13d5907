"""Tests for the corpus pipeline, using synthetic documents that exercise every filtering stage."""

import random

import corpus_pipeline
from survey_lake.llm import queries
from survey_lake.session import materialize
from tests.compare import sorted_column_values, records
from tests.llm.corpus import generate_text

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, row string"
)


def write_tables(spark, tables_dir, texts, benchmark_texts):
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, len(text or ""), "clash")
        for doc_id, text in texts
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        list(enumerate(benchmark_texts)), "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    rng = random.Random(1)
    text_a, text_b, text_c, text_d, benchmark_text = (
        generate_text(rng, 60, 10**6) for _ in range(5)
    )
    texts = {
        0: text_a,
        1: None,
        2: "404 - 500",
        3: text_a,
        4: f"{text_b}\n{text_a} indeed",
        5: text_c,
        7: f"{text_d} {benchmark_text}",
    }
    # Same words with different line breaks, so no line matches the original.
    texts[6] = "\n".join(text_c.split(" ", 30))
    tables_dir = write_tables(
        spark,
        tmp_path,
        [*texts.items(), (8, "short"), (8, "short")],
        [benchmark_text, None],
    )

    docs_df, ids_by_stage = queries.read_table(spark, tables_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, tables_dir))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage[name] = sorted_column_values(docs_df, "doc_id")
    assert ids_by_stage == {
        "language_id": [0, 3, 4, 5, 6, 7, 8, 8],
        "line_dedup": [0, 4, 5, 6, 7, 8, 8],
        "near_duplicates": [0, 4, 5, 7, 8, 8],
        "decontamination": [0, 4, 5, 8, 8],
    }
    assert [
        (row["text"], row["n_chars"]) for row in records(docs_df.where("doc_id = 4"))
    ] == [(text_b, len(text_b))]

    corpus_pipeline.main(["--tables", tables_dir, "--output", f"{tables_dir}/batches"])
    assert (
        sorted_column_values(spark.read.parquet(f"{tables_dir}/batches"), "doc_id")
        == ids_by_stage["decontamination"]
    )


def test_unlabelled_corpus_keeps_all_texts_containing_letters(spark):
    rows = [
        (doc_id, text, None, None, None, None)
        for doc_id, text in enumerate(["é", None, "42", "long " * 10**5])
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    assert sorted_column_values(
        corpus_pipeline.keep_identified_languages(spark, docs_df, ""), "doc_id"
    ) == [0, 3]


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
