"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

Documents are compared within buckets called *tiles*. Popcounts of hashed bitmap signatures give an upper bound
on each pair's overlap, and sorted arrays are only intersected for pairs that pass. Comparing a whole size
band would take quadratic time, so each tile is restricted to documents that share one rare shingle; the
prefix filter guarantees that every matching pair still shares a tile.

1. Deduplicate texts with identical words, and prune sets with too many unique shingles to match any other.
2. Assign the remaining sets to the tiles of their rarest shingles, in their own size band and the one below.
3. Compare each set with one central document of its tiles, which resolves a cluster (``family``) of near-duplicates
   in linear time. Then compare, in blocks, every pair that is not yet known to be connected.

Shingles are shuffled as 64-bit hashes, one per distinct shingle even if two hashes collide. A collision can therefore
only overestimate an overlap, and pairs that match on hashes are verified against the actual words.
"""

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from survey_lake.llm.expressions import text_version_hash
from survey_lake.llm.jaccard import Threshold
from survey_lake.llm.scratch import Scratch, broadcast_if_small
from survey_lake.llm.texts import (
    NON_WHITESPACE_BYTES,
    Texts,
    to_list_array,
    sizes_to_offsets,
    offsets_to_group_ids,
    make_text_udf,
    sum_by_group,
    window_hashes,
)
from survey_lake.operators.components import connected_components
from survey_lake.operators.joins import join_on, with_group_aggregates
from survey_lake.operators.ordered import top_n_per_group

_SIGNATURE_WORDS = 32
_TILE_KEY = ["shingle", "band"]


def group_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, block_size: int = 1024
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its connected component).

    Text is split on ASCII whitespace, and A-Z are lowercased. A document is represented by its set of ``width``-word
    shingles, or by a single shingle if it has fewer words. Two documents match if their Jaccard similarity is at
    least ``similarity``. Each task compares a document with about ``block_size`` others from the same tile.

    Null texts and texts without words never match. Every row is treated as a document, even if its id is duplicated
    or null. A very long text is processed by a single task and needs tens of times its size in memory.
    Empty input produces no rows.
    """
    threshold = Threshold.of(similarity)
    with Scratch(docs.sparkSession, "similar") as scratch:
        profiles, sets = _build_profiles_and_sets(scratch, docs, width, threshold)
        members = scratch.table(_assign_tiles(scratch, sets, threshold))
        center_edges = scratch.table(
            _verify_candidates(
                _find_center_pairs(members, threshold), sets, width, threshold
            ).drop("similarity")
        )
        two_hop_edges = center_edges.join(
            center_edges.toDF("b", "c"), "b", "left"
        ).select("a", F.coalesce("c", "b"))
        clusters = members.drop("central").join(
            two_hop_edges.toDF("node", "family"), "node", "left"
        )
        clusters = scratch.table(
            clusters.withColumn("family", F.coalesce("family", "node"))
        )
        candidate_pairs = scratch.table(
            _find_tile_pairs(scratch, clusters, sets, threshold, block_size)
        )
        components = connected_components(
            center_edges.union(
                _verify_candidates(candidate_pairs, sets, width, threshold).drop(
                    "similarity"
                )
            )
        )

        grouped = _deduplicate_profiles(profiles).join(components, "node", "left")
        grouped = scratch.table(
            grouped.select(
                "digest", "least", F.coalesce("component", "node").alias("group")
            )
        )
        component_ids = with_group_aggregates(
            grouped, ["group"], F.min("least").alias("component_id")
        )
        return scratch.result(
            profiles.join(component_ids, "digest", "left").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("component_id", "doc_id").alias("component_id"),
            )
        )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, block_size: int = 1024
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct word sequences, and a mapping from each row to its sequence.

    Matching works as in ``group_near_duplicates``. A sequence is identified by the minimum id of its documents.
    The pairs have ``set_id``, the greater ``other_id`` and ``similarity``; the mapping has ``doc_id`` and ``set_id``,
    which is null for texts without words. The number of pairs is quadratic in the size of a near-duplicate cluster,
    so prefer ``group_near_duplicates`` when only the groups are needed.
    """
    threshold = Threshold.of(similarity)
    with Scratch(docs.sparkSession, "similar") as scratch:
        profiles, sets = _build_profiles_and_sets(scratch, docs, width, threshold)
        singleton_clusters = scratch.table(
            _assign_tiles(scratch, sets, threshold).withColumn("family", F.col("node"))
        )
        candidate_pairs = scratch.table(
            _find_tile_pairs(scratch, singleton_clusters, sets, threshold, block_size)
        )
        edges = _verify_candidates(candidate_pairs, sets, width, threshold)
        set_ids = scratch.table(_deduplicate_profiles(profiles))
        for side in "ab":
            edges = edges.join(
                set_ids.select(
                    F.col("node").alias(side), F.col("least").alias(f"{side}_id")
                ),
                side,
            )
        id_cols = F.least("a_id", "b_id").alias("set_id"), F.greatest(
            "a_id", "b_id"
        ).alias("other_id")
        membership = profiles.join(set_ids, "digest", "left").select(
            "doc_id", F.col("least").alias("set_id")
        )
        return scratch.result(edges.select(*id_cols, "similarity")), scratch.result(
            membership
        )


def drop_near_duplicate_documents(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep, unchanged, the rows with the minimum id of their ``group_near_duplicates`` group or with a null id."""
    duplicate_ids = (
        group_near_duplicates(docs, width, similarity)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").select(
        *[f"`{name}`" for name in docs.columns]
    )


def _words(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the lowercased words of each text."""
    return (
        (text.as_py() or b"").lower().split() for text in texts.cast(pa.large_binary())
    )


def _exact_shingles(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    return set(zip(*[words[start:] for start in range(min(width, len(words)))]))


def _hash_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return the concatenated sorted hashes of each text's distinct shingles, their offsets, and per-text word digests."""
    lowered = Texts.of(texts).lowered()
    word_spans = lowered.words(NON_WHITESPACE_BYTES)
    hashes = window_hashes(lowered.hashes(word_spans), word_spans.room(), width).view(
        np.int64
    )
    sets, digests = [], []
    for start, words in zip(word_spans.offsets.tolist(), _words(texts)):
        text_hashes = hashes[start : start + max(len(words) - width + 1, bool(words))]
        sets.append(_deduplicate_shingle_hashes(text_hashes, words, width))
        digests.append(hashlib.sha256(b" ".join(words)).digest())
    return (
        np.concatenate(sets),
        sizes_to_offsets([len(text_hashes) for text_hashes in sets]),
        digests,
    )


def _deduplicate_shingle_hashes(
    hashes: np.ndarray, words: list[bytes], width: int
) -> np.ndarray:
    """Return one text's sorted hashes, dropping duplicate shingles but keeping distinct ones whose hashes collide."""
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return sorted_hashes
    has_duplicate = _isin_sorted(duplicate_hashes, hashes)
    shingle_to_index = {
        tuple(words[i : i + width]): i for i in np.flatnonzero(has_duplicate).tolist()
    }
    return np.sort(
        np.concatenate(
            [hashes[~has_duplicate], hashes[list(shingle_to_index.values())]]
        )
    )


def _isin_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    return sorted_array.take(sorted_array.searchsorted(values), mode="clip") == values


def _make_profile_udf(width: int, sampled: float) -> Callable[..., Column]:
    """Build a UDF that returns a text's ``digest``, shingle set ``size`` and a hash-based ``sample`` of its shingles."""

    def compute_profile(texts: pa.Array) -> dict[str, object]:
        shingles, offsets, digests = _hash_shingles(texts, width)
        in_sample = (shingles & 0xFFFF) < sampled * 0x10000
        return {
            "size": np.diff(offsets),
            "digest": digests,
            "sample": to_list_array(
                sizes_to_offsets(sum_by_group(in_sample, offsets)), shingles[in_sample]
            ),
        }

    return make_text_udf(
        compute_profile, "size long, digest binary, sample array<long>"
    )


def _make_shingle_set_udf(width: int) -> Callable[..., Column]:
    """Build a UDF that returns a text's shingle set ``size``, sorted ``shingles`` and bitmap signature ``bits``."""

    def compute_shingle_set(texts: pa.Array) -> dict[str, object]:
        shingles, offsets, _ = _hash_shingles(texts, width)
        bits = np.zeros(len(texts) * _SIGNATURE_WORDS, np.int64)
        bitmap_indices = (
            offsets_to_group_ids(offsets) * _SIGNATURE_WORDS
            + (shingles >> 6) % _SIGNATURE_WORDS
        )
        np.bitwise_xor.at(bits, bitmap_indices, 1 << (shingles & 63))
        signatures = to_list_array(np.arange(len(texts) + 1) * _SIGNATURE_WORDS, bits)
        return {
            "size": np.diff(offsets),
            "shingles": to_list_array(offsets, shingles),
            "bits": signatures,
        }

    return make_text_udf(
        compute_shingle_set, "size long, shingles array<long>, bits array<long>"
    )


def _build_profiles_and_sets(
    scratch: Scratch, docs: DataFrame, width: int, threshold: Threshold
) -> tuple[DataFrame, DataFrame]:
    """Return each row's profile with a unique ``node`` id, and the distinct shingle sets that may have a match."""
    docs = docs.select("doc_id", text_version_hash(), "text")
    # Sample slightly more of the hash range than the fraction of shingles in which matching sets can differ.
    profile = _make_profile_udf(width, sampled=min(1.0, 1.4 * (1 - threshold.share)))(
        "text"
    ).alias("profile")
    profiles = docs.select("doc_id", "version", profile).select(
        "doc_id", "version", "profile.*"
    )
    profiles = scratch.table(
        profiles.withColumn("node", F.monotonically_increasing_id())
    )

    candidates = broadcast_if_small(
        scratch.table(_find_candidate_sets(profiles, threshold))
    )
    shingle_set = _make_shingle_set_udf(width)("text").alias("set")
    sets = join_on(docs, candidates, ["doc_id", "version"]).select(
        "node", "text", shingle_set
    )
    # Duplicate input rows produce the same set more than once, so deduplicate by node.
    sets = top_n_per_group(sets.select("node", "text", "set.*"), ["node"], ["size"], 1)
    return profiles, scratch.table(sets.drop("rank"))


def _deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Return one row per ``digest`` with its minimum ``node`` and doc_id (``least``), skipping texts without words."""
    return (
        profiles.where("size > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("node"), F.min("doc_id").alias("least"))
    )


def _find_candidate_sets(profiles: DataFrame, threshold: Threshold) -> DataFrame:
    """Return the first row of each distinct set, pruning sets whose sampled shingles rule out any match."""
    distinct_profiles = top_n_per_group(
        profiles.where("size > 0"), ["digest"], ["node"], 1
    )
    by_shingle = distinct_profiles.select(
        "node", F.explode("sample").alias("shingle")
    ).groupBy("shingle")
    unique_counts = (
        by_shingle.agg(F.min("node").alias("node"), F.count("*").alias("n"))
        .where("n = 1")
        .groupBy("node")
        .count()
    )
    can_match = F.col("size") - F.zeroifnull("count") >= threshold.least_overlap(
        F.col("size")
    )
    return (
        distinct_profiles.drop("sample")
        .join(unique_counts, "node", "left")
        .where(can_match)
        .select("doc_id", "version", "node")
    )


def _assign_tiles(scratch: Scratch, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Return one row per set and tile, with the set's centrality (``central``) and suffix length (``room``).

    The suffix is the tile's shingle and all those after it, when ordered by ascending document frequency.
    """
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = scratch.table(
        postings.groupBy("shingle").count().where("count > 1")
    )
    # Shingles unique to a set sort first and cannot produce a pair, so only shared shingles are ranked.
    frequency_window = Window.partitionBy("node").orderBy("count", "shingle")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_shared = F.count("*").over(full_window)
    # The original document of a cluster has no unique shingles, and even its rarest shingle is frequent.
    centrality = F.struct(
        (n_shared / F.col("size")).alias("shared"),
        F.min("count").over(full_window).alias("rarest"),
    )
    suffix_length = n_shared - F.row_number().over(frequency_window) + 1
    ranked = (
        postings.join(shared_shingles, "shingle")
        .withColumns({"room": suffix_length, "central": centrality})
        .drop("count")
    )
    # The size ratio of matching sets is below the ratio between bands, so they are at most one band apart.
    size_band = F.floor(F.log("size") / math.log(1.001 / threshold.share))
    prefixes = ranked.where(F.col("room") >= threshold.least_overlap(F.col("size")))
    return prefixes.select(
        "*", F.posexplode(F.array(size_band, size_band - 1)).alias("visiting", "band")
    )


def _passes_positional_filter(this: str, other: str, threshold: Threshold) -> Column:
    """Check whether two members of a tile can match, assuming the tile's shingle is the first that they share."""
    return threshold.reached(
        F.least(f"{this}.room", f"{other}.room"),
        F.col(f"{this}.size"),
        F.col(f"{other}.size"),
    )


def _passes_signature_filter(this: str, other: str, threshold: Threshold) -> Column:
    """Check whether two sets can match, given the Hamming distance between their signatures."""
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count({this}.bits[{i}] ^ {other}.bits[{i}])"
            for i in range(_SIGNATURE_WORDS)
        )
    )
    sizes = F.col(f"{this}.size"), F.col(f"{other}.size")
    return threshold.reached(threshold.most_shared(hamming_distance, *sizes), *sizes)


def _find_center_pairs(members: DataFrame, threshold: Threshold) -> DataFrame:
    """Pair each set ``a`` with the most central tile center ``b`` that it may match, excluding self-pairs."""
    members = members.select(
        *_TILE_KEY, F.struct("central", "node", "size", "room").alias("member")
    )
    with_centers = with_group_aggregates(
        members, _TILE_KEY, F.max("member").alias("centre")
    )
    candidates = with_centers.where(
        _passes_positional_filter("member", "centre", threshold)
    )
    center_pairs = candidates.groupBy(F.col("member.node").alias("a")).agg(
        F.max("centre")["node"].alias("b")
    )
    return center_pairs.where("a != b")


def _find_tile_pairs(
    scratch: Scratch,
    members: DataFrame,
    sets: DataFrame,
    threshold: Threshold,
    block_size: int,
) -> DataFrame:
    """Return candidate pairs (``a``, ``b``) that share a tile, pass its filters, and differ in cluster (``family``)."""
    # The smaller set of a matching pair is in its own size band, with a suffix long enough to match a set of equal size.
    can_be_smaller_set = (F.col("visiting") == 0) & threshold.reached(
        F.col("room"), F.col("size"), F.col("size")
    )
    cluster_stats = members.groupBy(*_TILE_KEY, "family").agg(
        F.count("*").alias("n"), F.bool_or(can_be_smaller_set).alias("hosts")
    )
    tile_stats = cluster_stats.groupBy(*_TILE_KEY).agg(
        F.max_by("family", "n").alias("largest"),
        F.ceil(F.sum("n") / block_size).alias("n_blocks"),
        (F.bool_or("hosts") & (F.count("*") > 1)).alias("open"),
    )
    tiles = scratch.table(
        join_on(members, tile_stats.where("open"), _TILE_KEY).join(
            sets.select("node", "bits"), "node"
        )
    )

    # Avoid self-joining a tile's largest cluster: only members of other clusters are replicated to every block.
    blocks = tiles.withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks")).alias(
        "b"
    )
    block_ids = F.expr("explode(sequence(0, n_blocks - 1))")
    replicated = (
        tiles.where("family != largest").withColumn("block", block_ids).alias("a")
    )
    join_condition = F.expr(
        "a.shingle = b.shingle AND a.band = b.band AND a.block = b.block AND a.family != b.family"
        " AND a.visiting + b.visiting < 2 AND (b.family = a.largest OR a.node < b.node)"
    )
    pairs = replicated.join(
        blocks,
        join_condition
        & _passes_positional_filter("a", "b", threshold)
        & _passes_signature_filter("a", "b", threshold),
    )
    return pairs.select(
        F.least("a.node", "b.node").alias("a"),
        F.greatest("a.node", "b.node").alias("b"),
    ).distinct()


def _verify_candidates(
    pairs: DataFrame, sets: DataFrame, width: int, threshold: Threshold
) -> DataFrame:
    """Return the pairs (``a``, ``b``) that meet the threshold, with their exact Jaccard ``similarity``."""
    numerator, denominator = threshold.share.as_integer_ratio()

    def compute_overlaps(
        left_sets: pa.Array, right_sets: pa.Array, *texts: pa.Array
    ) -> pa.Array:
        overlaps = []
        for row, (left, right) in enumerate(zip(left_sets, right_sets)):
            overlap = int(
                np.count_nonzero(
                    _isin_sorted(right.values.to_numpy(), left.values.to_numpy())
                )
            )
            if (
                overlap * (numerator + denominator)
                >= (len(left) + len(right)) * numerator
            ):
                exact_sets = (
                    _exact_shingles(*_words(side[row : row + 1]), width)
                    for side in texts
                )
                overlap = len(set.intersection(*exact_sets))
            overlaps.append(overlap)
        return pa.array(overlaps, pa.int64())

    sets = sets.select("node", F.struct("size", "shingles", "bits", "text"))
    joined = pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "other"), "b")
    overlap_udf = F.arrow_udf(compute_overlaps, "long").asNondeterministic()
    overlap = overlap_udf("one.shingles", "other.shingles", "one.text", "other.text")
    with_overlap = joined.where(
        _passes_signature_filter("one", "other", threshold)
    ).select("*", overlap.alias("overlap"))
    matches = with_overlap.where(
        threshold.reached(F.col("overlap"), F.col("one.size"), F.col("other.size"))
    )
    return matches.selectExpr(
        "a", "b", "overlap / (one.size + other.size - overlap) AS similarity"
    )
