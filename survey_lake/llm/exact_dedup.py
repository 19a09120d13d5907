"""Exact deduplication with content-defined chunking, using only Spark expressions.

Each text is split into chunks at content-defined boundaries. Each distinct chunk is shuffled once to
check for hash collisions, and the few colliding chunks are disambiguated by a variant number.
A document is then represented by its *recipe*, the list of its chunk identifiers, and equal recipes imply
equal texts. Long documents are never shuffled whole, and their duplicates are never grouped in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from survey_lake.llm.expressions import ascii_lower
from survey_lake.llm.scratch import Scratch
from survey_lake.operators.joins import with_group_aggregates


def split_into_chunks(
    text: Column, min_chars: int = 1024, max_chars: int = 8192
) -> Column:
    """Split text losslessly into chunks that end at the first newline after ``min_chars``, or at ``max_chars``.

    Texts that share a long passage quickly converge on the same chunk boundaries, regardless of its offset.
    """
    chunk_pattern = (
        rf"(?s)\A\z|.{{1,{min_chars}}}+[^\n]{{0,{max_chars - min_chars - 1}}}+\n?"
    )
    return F.regexp_extract_all(text, F.lit(chunk_pattern), 0)


def group_exact_duplicates(
    docs: DataFrame, min_chars: int = 1024, max_chars: int = 8192, hash_bits: int = 64
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared with A to Z lowercased and null treated as empty; the digest is of this normalized
    text. The largest ``doc_id`` in each group is kept. Identical rows are all returned and counted, and
    share the same ``kept`` value. A row with a null id is kept only if every id in its group is null.
    A very long text is chunked by a single task, and only its chunks are shuffled. Empty input returns no rows.
    The chunk sizes and ``hash_bits`` affect performance but never the result.
    """
    normalized_df = docs.select(
        "doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("text")
    )
    chunks_df = normalized_df.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), "text"
    ).select(
        "doc_id",
        "text_sha256",
        F.posexplode(split_into_chunks(F.col("text"), min_chars, max_chars)).alias(
            "place", "chunk"
        ),
    )
    chunk_hash = F.shiftrightunsigned(F.xxhash64("chunk"), 64 - hash_bits).alias("hash")

    with Scratch(docs.sparkSession, "recipes") as scratch:
        distinct_chunks_df = (
            chunks_df.select("chunk").distinct().select(chunk_hash, "chunk")
        )
        collisions_df = scratch.table(
            distinct_chunks_df.groupBy("hash").count().where("count > 1").select("hash")
        )
        if collisions_df.isEmpty():
            disambiguated_df = chunks_df.withColumn("variant", F.lit(0))
        else:
            variant = (
                F.row_number()
                .over(Window.partitionBy("hash").orderBy("chunk"))
                .alias("variant")
            )
            colliding_chunks_df = (
                chunks_df.select(chunk_hash, "chunk")
                .join(collisions_df, "hash", "left_semi")
                .distinct()
            )
            disambiguated_df = chunks_df.join(
                scratch.table(colliding_chunks_df.select("chunk", variant)),
                "chunk",
                "left",
            )
        recipe = F.sort_array(
            F.collect_set(F.struct("place", chunk_hash, "variant"))
        ).alias("recipe")
        n_rows = F.count_if(F.col("place") == 0).alias("n")
        recipes_df = scratch.result(
            disambiguated_df.groupBy("doc_id", "text_sha256").agg(recipe, n_rows)
        )

    grouped_df = with_group_aggregates(
        recipes_df,
        ["recipe"],
        F.max("doc_id").alias("keep_id"),
        F.sum("n").alias("group_size"),
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    copy_index = F.explode(F.sequence(F.lit(1), "n")).alias("copy")
    return grouped_df.select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", copy_index
    ).drop("copy")
