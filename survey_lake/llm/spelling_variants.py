"""Group spelling variants using a permuterm index of the vocabulary.

Two words are *neighbors* if their edit distance is 1 (one insertion, deletion or substitution). Each word gets
a terminator and is rotated so that each of its characters comes last in turn. Neighbors then have
rotations that differ only in that character (Manning, Raghavan and Schütze, "Introduction to information
retrieval", 2008, chapter 3), so they are adjacent once all rotations are sorted::

    r$colo      color    the full rotation is the prefix: the shorter word of an insertion
    r$colo|i    coloir   the last character is skipped
    r$colo|u    colour

All words in one prefix range are neighbors, and a range has at most one word per character of the alphabet,
plus one. A single scan of the ranges gives each word's neighbor count and most frequent neighbor.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from survey_lake.llm.expressions import ascii_lower
from survey_lake.llm.scratch import Scratch
from survey_lake.operators.ordered import row_number, scan_groups

# ASCII letters, plus the Latin-1 range that contains the accented letters.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for every match of ``pattern`` in each full text, with A-Z lowercased.

    Null and empty texts produce no rows, duplicate rows are not removed, and a very long text is tokenized by one task.
    """
    matches = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word"),
    )
    return matches.withColumn("word", ascii_lower(F.col("word")))


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences."""
    word_counts = (
        words.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return word_counts.where(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame, ratio: int = 2, chunk_size: int = 64
) -> DataFrame:
    """Given rows of ``word`` and ``n``, return each ``word`` with ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the word's most frequent neighbor, if that is at least ``ratio`` times as frequent; otherwise ``form``
    and ``form_n`` are null. Ties are broken by code point order. ``root`` is the canonical spelling reached by following
    forms transitively, or the word itself if it has no form. ``n_near`` is the total number of neighbors.

    Counts for duplicate words are summed. Rows with a null or empty word, or without a positive ``n``, are ignored,
    and empty input produces no rows. Words longer than ``chunk_size`` characters are rotated in chunks (stretches)
    so that their rotations do not take quadratic space; this does not affect the result.
    """
    if ratio < 2 or chunk_size < 1:
        raise ValueError("the ratio must be at least 2, and the stretch at least 1")
    with Scratch(vocabulary.sparkSession, "variants") as scratch:
        word_counts = scratch.table(
            vocabulary.where("word != '' AND n > 0")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        # Ids are assigned by descending frequency, so the most frequent word of a group has the minimum id.
        words = scratch.table(
            scan_groups(word_counts, [], [F.desc("n"), "word"], id=row_number())
        )
        neighbors = scratch.table(
            _find_neighbors(_generate_rotations(words, chunk_size))
        )

        best_neighbors = neighbors.join(
            words.select("id", "word", "n").toDF("best", "form", "form_n"), "best"
        )
        meets_ratio = F.expr(f"form_n div {ratio:d}") >= F.col("n")
        form_cols = {
            name: F.when(meets_ratio, F.col(name))
            for name in ("best", "form", "form_n")
        }
        with_forms = scratch.table(
            words.join(best_neighbors, "id", "left").withColumns(form_cols)
        )

        roots = _resolve_roots(
            scratch, with_forms.where("form IS NOT NULL").select("id", "best", "form")
        )
        return scratch.result(
            with_forms.join(roots, "id", "left").select(
                "word",
                "form",
                F.coalesce("root", "word").alias("root"),
                "n",
                F.zeroifnull("n_near").alias("n_near"),
                "form_n",
            )
        )


def _generate_rotations(words: DataFrame, chunk_size: int) -> DataFrame:
    """Generate each word's rotations, with the sort key (``prefix``) and the edit position (``place``).

    ``skips`` is true if the rotation omits its last character. ``repeats`` flags a duplicate deletion, where the omitted
    character equals the one before it. For long words, only the chunk containing the edit is rotated, and a SHA-256
    digest of the remainder follows the terminator. Chunk boundaries depend only on ``span``, the length of the
    longer word of a pair.
    """
    word, span, size, start, offset = map(
        F.col, ("word", "span", "size", "start", "cut")
    )
    n_skipped = F.col("skips").cast("int")

    def slice_text(text: Column, begin: Column, end: Column) -> Column:
        return F.substr(text, begin + 1, end - begin)

    chunk_bounds = (
        words.select(
            "id", "word", F.explode(F.array(F.lit(True), F.lit(False))).alias("skips")
        )
        .withColumn("span", F.length(word) + 1 - n_skipped)
        .withColumn("size", F.greatest(F.lit(chunk_size), F.sqrt(span).cast("int")))
        .withColumn("start", F.explode(F.sequence(F.lit(0), span - 1, size)))
        .withColumn("size", F.least(size, span - start))
    )
    end = start + size - 1 + n_skipped
    remainder_hash = F.when(
        size < span,
        F.sha2(F.concat(F.left(word, start), slice_text(word, end, span)), 256),
    ).otherwise("")
    chunks = chunk_bounds.select(
        "id",
        "skips",
        "start",
        "size",
        slice_text(word, start, end).alias("piece"),
        F.when(start > 0, slice_text(word, start - 1, start)).alias("before"),
        F.concat(F.lit("$"), remainder_hash).alias("terminator"),
    ).withColumn("cut", F.explode(F.sequence(F.lit(0), size - 1)))

    chunk = F.col("piece")
    previous_char = F.when(offset > 0, slice_text(chunk, offset - 1, offset)).otherwise(
        F.col("before")
    )
    return chunks.select(
        F.concat(
            slice_text(chunk, offset + n_skipped, size),
            "terminator",
            F.left(chunk, offset),
        ).alias("prefix"),
        (start + offset).alias("place"),
        "id",
        "skips",
        (
            F.col("skips")
            & slice_text(chunk, offset, offset + 1).eqNullSafe(previous_char)
        ).alias("repeats"),
    )


def _find_neighbors(rotations: DataFrame) -> DataFrame:
    """For each ``id`` with neighbors, return their count ``n_near`` and the minimum id (``best``), including its own."""
    prefix_window = Window.partitionBy("prefix", "place")
    skips, repeats = F.col("skips"), F.col("repeats")
    range_stats = (
        rotations.repartitionByRange("prefix", "place")
        .sortWithinPartitions("prefix", "place")
        .select(
            "id",
            "skips",
            "repeats",
            F.count_if(skips).over(prefix_window).alias("n_longer"),
            F.count_if(repeats).over(prefix_window).alias("n_repeats"),
            F.count_if(~skips).over(prefix_window).alias("n_shorter"),
            F.min("id").over(prefix_window).alias("best"),
        )
    )
    # A substitution appears in one range. A deletion from a run of identical letters appears in one range per
    # letter, so it is only counted in the first.
    n_neighbors = F.when(
        skips, F.col("n_longer") - 1 + F.when(repeats, 0).otherwise(F.col("n_shorter"))
    )
    n_neighbors = n_neighbors.otherwise(F.col("n_longer") - F.col("n_repeats"))
    with_neighbors = range_stats.where("n_longer + n_shorter > 1")
    return with_neighbors.groupBy("id").agg(
        F.sum(n_neighbors).alias("n_near"), F.min("best").alias("best")
    )


def _resolve_roots(scratch: Scratch, forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``id`` by pointer jumping, given rows of (word id, form id, form spelling).

    Each iteration doubles the number of hops. Word counts at least double per hop, so six iterations reach any root.
    """
    pointers = forms.toDF("id", "via", "root")
    while True:
        next_hops = pointers.select("id", "via", "root").toDF(
            "via", "next_via", "next_root"
        )
        pointers = scratch.table(
            pointers.join(next_hops, "via", "left").select(
                "id",
                F.coalesce("next_via", "via").alias("via"),
                F.coalesce("next_root", "root").alias("root"),
                F.isnotnull("next_via").alias("moved"),
            )
        )
        if pointers.where("moved").isEmpty():
            return pointers.select("id", "root")
