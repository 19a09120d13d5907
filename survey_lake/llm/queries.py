"""Queries that run each operator with its production parameters on a full table in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_lake.llm import (
    decontamination,
    exact_dedup,
    language_id,
    length_buckets,
    lexical_search,
    line_dedup,
    quality_ranking,
    shingle_join,
    spelling_variants,
    suffix_dedup,
    token_files,
    url_filter,
)
from survey_lake.llm.token_encoding import read_tokenizer
from survey_lake.session import configure_session, new_scratch_path

QUALITY_THRESHOLD = 0.3
END_OF_DOCUMENT_ID = 1
# Each rule is (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Flag the 20% of documents that are held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    prediction = language_id.identify_language(
        spark,
        language_id.train_language_model(docs.where(~_is_held_out())),
        F.col("text"),
    )
    return docs.select("doc_id", _is_held_out(), prediction.alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.array_join("found.mixture.lang", ",").alias("languages"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    ranker = quality_ranking.fit(docs, quality_ranking.build_preference_pairs(labels))
    ranked = quality_ranking.rank(
        docs, ranker, labels=labels, score_at_cut=QUALITY_THRESHOLD
    )
    return ranked.select(
        "doc_id",
        _is_held_out(),
        "score",
        F.col("kept").cast("int").alias("predicted"),
        "quantile",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens and assign each sequence a batch position."""
    return length_buckets.pack_sequences(
        read_table(spark, data_dir, "documents"), length_buckets.Vocabulary.load()
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 100 bytes or more; return per-document stats and a hash of the remaining text."""
    return suffix_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by benchmark 10-grams, and summarize the matching items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return shingle_join.group_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, similarity=0.85
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates."""
    return exact_dedup.group_exact_duplicates(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by matching a URL rule directly or through an alias."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.classify_pages(
        read_table(spark, data_dir, "pages"), F.broadcast(rules)
    )


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document, and report total and removed line counts."""
    return line_dedup.deduplicate_lines(read_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's token offset, count and checksum."""
    token_dir = new_scratch_path(spark, "tokens")
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"),
        token_dir,
        read_tokenizer(),
        END_OF_DOCUMENT_ID,
    )
    tokens = token_files.read_tokens(spark, token_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return lexical_search.search(docs, benchmark, k=10)


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to the more frequent spelling that it is a variant of."""
    words = spelling_variants.extract_words(read_table(spark, data_dir, "documents"))
    return spelling_variants.group_variants(spelling_variants.count_words(words))
