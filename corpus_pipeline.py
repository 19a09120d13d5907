"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and sequence packing.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage
except the last preserves its input columns, including extra columns with any name.
In every stage, empty input produces empty output, and a very long text is processed unsplit by a single task.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_lake.llm import (
    decontamination,
    language_id,
    length_buckets,
    line_dedup,
    shingle_join,
)
from survey_lake.llm.queries import read_table
from survey_lake.llm.scratch import Scratch
from survey_lake.session import configure_session, start_session


def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language_id.LanguageModel | None = None,
) -> DataFrame:
    """Drop documents that have no letters (including null text) or no dominant language.

    If ``model`` is omitted, one is trained on the ``lang`` column; if that is all null, only documents without
    letters are dropped. Duplicate rows are kept or dropped together, and language ties are broken alphabetically.
    """
    configure_session(spark)
    return language_id.filter_by_language_score(
        docs, model or language_id.train_language_model(docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, drop documents left blank, and recompute ``n_chars`` if present.

    Among identical lines, the first occurrence in the document with the lowest id is kept. Duplicate rows count as
    one document and are all kept. No lines are removed from rows with a null id.
    """
    configure_session(spark)
    deduped_df = line_dedup.remove_similar_lines(docs).where(F.col("text").rlike(r"\S"))
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8.

    The document with the lowest id is kept, including its duplicate rows. Rows with a null id or no words are kept.
    """
    configure_session(spark)
    return shingle_join.drop_near_duplicate_documents(docs, width=5, similarity=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full.

    Each row is checked independently, including duplicates. Null and empty texts never match.
    """
    return decontamination.remove_contaminated_documents(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into batches, returning one row per sequence.

    Duplicate rows are each packed, and null or empty texts are skipped. Sequences in a bucket are ordered by hash.
    """
    configure_session(spark)
    return length_buckets.pack_sequences(docs, length_buckets.Vocabulary.load())


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with Scratch(spark, "pipeline") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        # Packing materializes its own output, so it stays readable after the intermediate tables are deleted.
        return packing_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed sequences"
    )
    args = parser.parse_args(argv)
    run(start_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
