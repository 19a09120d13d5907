"""Exact top-k document retrieval using integer BM25 scores.

The score is the inner product of two sparse vectors: the query's term weights and the document's term
*impacts*. Queries are processed in blocks of bounded size. For each block:

1. Each document is reduced to its length and its frequencies of the block's terms, which Spark aggregates into
   corpus statistics.
2. Each task indexes its documents in ball trees and runs a best-first search for every query.
3. The per-task top-k results are merged. Only these results and one count per term and task are shuffled.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survey_lake.llm.ball_tree import TopKSearch, Vectors, build_ball_tree
from survey_lake.llm.scratch import Scratch
from survey_lake.llm.texts import (
    Texts,
    build_byte_mask_table,
    to_list_array,
    sizes_to_offsets,
    offsets_to_group_ids,
    pieces,
)
from survey_lake.operators.ordered import scan_groups, sum_before, top_n_per_group

# Terms are delimited by any non-alphanumeric ASCII character.
_SEPARATORS = bytes(
    value
    for value in range(128)
    if chr(value) not in string.ascii_letters + string.digits
)
_TERM_BYTES = build_byte_mask_table(_SEPARATORS, negate=True)
# Fixed overhead added to each query's text size, so the number of queries per block is also bounded.
_QUERY_BYTES = 64
# Approximate limit on the total number of (document, term) entries in one ball tree.
_MAX_TREE_ENTRIES = 1 << 19
_HITS_SCHEMA = "query long, doc_id long, score long"


@dataclass(frozen=True)
class BM25Scoring:
    """Fixed-point BM25 scoring, with ``k1`` in tenths and ``b`` in percent. All divisions round down."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be between 0 and 100 percent"
            )

    @staticmethod
    def weight(doc_freq: int, n_documents: int) -> int:
        """Return a term's inverse document frequency (IDF), in thousandths."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def norm(self, length: Column, n_documents: int, total_length: int) -> Column:
        """Return the length normalization factor ``1 - b + b * length / avg_length``, in percent."""
        scaled_length = length.cast("decimal(19)") * (self.b_percent * n_documents)
        return (
            100
            - self.b_percent
            + F.call_function("div", scaled_length, F.lit(total_length))
        )

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated, length-normalized term frequencies, in millionths."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: BM25Scoring = BM25Scoring(),
    block_bytes: int = 1 << 20,
    leaf_size: int = 32,
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each query.

    ``queries`` must have ``item_id`` and ``text`` columns. The result has ``item_id``, ``rank`` (1-based),
    ``doc_id`` and ``score``, with ties broken by ascending ``doc_id``. Terms are maximal runs of ASCII letters,
    digits and non-ASCII characters, with A to Z lowercased; a repeated query term counts once per occurrence.
    The corpus is scanned once per ``block_bytes`` of queries, which is how much the driver collects and
    broadcasts at a time. Neither ``block_bytes`` nor ``leaf_size`` affects the result.

    Null or empty texts have no terms, so they never match and are excluded from the document count. Each row is
    a separate document or query, even if it is a duplicate or its ``item_id`` is null. Documents with a null id
    count toward corpus statistics but are never returned. A very long text must fit in a single task's memory,
    and a very long query in the driver's as well. If either input is empty, the result is empty.
    """
    if min(k, block_bytes, leaf_size) < 1:
        raise ValueError("k, block_bytes and leaf_size must be at least 1")
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with Scratch(spark, "search") as scratch:
        # A query's id is its byte offset: the total size of all preceding queries, including overhead.
        query_offset = sum_before(F.octet_length("text").cast("long") + _QUERY_BYTES)
        queries = queries.select("item_id", "text").where("text != ''")
        queries = scratch.table(
            scan_groups(queries, [], ["item_id", "text"], query=query_offset)
        )
        hits = [spark.createDataFrame([], _HITS_SCHEMA).limit(0)]
        for start in range(
            0, (queries.agg(F.max("query")).first()[0] or 0) + 1, block_bytes
        ):
            block = queries.where(
                F.col("query").between(start, start + block_bytes - 1)
            ).select("query", "text")
            hits += _search_block(scratch, docs, block.toArrow(), k, scoring, leaf_size)
        top_hits = top_n_per_group(
            reduce(DataFrame.union, hits), ["query"], [F.desc("score"), "doc_id"], k
        )
        return scratch.result(
            top_hits.join(queries, "query").select("item_id", "rank", "doc_id", "score")
        )


def _search_block(
    result_scratch: Scratch,
    docs: DataFrame,
    block: pa.Table,
    k: int,
    scoring: BM25Scoring,
    leaf_size: int,
) -> list[DataFrame]:
    """Return one DataFrame of per-task top-k hits for a query block, or ``[]`` if no query term is in the corpus."""
    terms, offsets = (
        _extract_terms(block["text"].combine_chunks()) if len(block) else ((), ())
    )
    if not len(terms):
        return []
    vocabulary = terms.unique()
    with Scratch(docs.sparkSession, "term-counts") as scratch:
        term_counts = scratch.table(_count_terms(docs, vocabulary))
        doc_freqs = (
            term_counts.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        if not len(doc_freqs):
            return []
        n_documents, total_length = term_counts.agg(
            F.count("*"), F.sum("length")
        ).first()
        idf = np.zeros(len(vocabulary), np.int64)
        idf[doc_freqs["term"].to_numpy()] = [
            scoring.weight(n, n_documents) for n in doc_freqs["count"].to_pylist()
        ]
        queries = _build_term_frequency_vectors(terms, offsets, vocabulary)
        queries = Vectors(
            queries.offsets, queries.terms, queries.values * idf[queries.terms]
        )

        candidates = term_counts.where("doc_id IS NOT NULL AND size(terms) > 0")
        candidates = candidates.withColumn(
            "norm", scoring.norm(F.col("length"), n_documents, total_length)
        )
        return [
            result_scratch.table(
                _top_k_per_partition(
                    candidates,
                    block["query"].to_pylist(),
                    queries,
                    k,
                    scoring,
                    leaf_size,
                )
            )
        ]


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the terms of all texts, and each text's offsets into it."""
    texts = Texts.of(texts).lowered()
    words = texts.words(_TERM_BYTES)
    buffers = map(
        pa.py_buffer,
        (
            sizes_to_offsets(words.ends - words.starts),
            texts.data.translate(None, _SEPARATORS),
        ),
    )
    return (
        pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, *buffers]),
        words.offsets,
    )


def _build_term_frequency_vectors(
    terms: pa.Array, offsets: np.ndarray, vocabulary: pa.Array
) -> Vectors:
    """Build a sparse term frequency vector for each text, ignoring out-of-vocabulary terms."""
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    flat_ids, counts = np.unique(
        (offsets_to_group_ids(offsets) * len(vocabulary) + term_ids)[term_ids >= 0],
        return_counts=True,
    )
    return Vectors(
        np.searchsorted(flat_ids, np.arange(len(offsets)) * len(vocabulary)),
        flat_ids % len(vocabulary),
        counts,
    )


def _count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return the ``length``, in-vocabulary ``terms`` and their ``counts`` for each document with at least one term."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        vocabulary.to_pylist()
    )

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_vocabulary = pa.array(broadcast_vocabulary.value, pa.large_binary())
        for chunk in (
            batch[rows] for batch in batches for rows in pieces(batch["text"], 2 << 20)
        ):
            terms, offsets = _extract_terms(chunk["text"])
            term_freqs = _build_term_frequency_vectors(terms, offsets, local_vocabulary)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "length": np.diff(offsets),
                    "terms": to_list_array(
                        term_freqs.offsets, term_freqs.terms.astype(np.int32)
                    ),
                    "counts": to_list_array(
                        term_freqs.offsets, term_freqs.values.astype(np.int32)
                    ),
                }
            )

    return docs.mapInArrow(
        count_batch_terms,
        "doc_id long, length long, terms array<int>, counts array<int>",
    ).where("length > 0")


def _top_k_per_partition(
    docs: DataFrame,
    query_ids: list[int],
    queries: Vectors,
    k: int,
    scoring: BM25Scoring,
    leaf_size: int,
) -> DataFrame:
    """Return each partition's top ``k`` documents per query. Hits from earlier trees are used to prune later ones."""
    broadcast_queries = docs.sparkSession.sparkContext.broadcast(
        (query_ids, vars(queries))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_vectors = Vectors(**broadcast_queries.value[1])
        searchers = {
            query_id: TopKSearch(*query_vectors.entries(row), k)
            for row, query_id in enumerate(broadcast_queries.value[0])
        }
        for doc_ids, impacts in _iter_impact_vectors(batches, scoring):
            tree = build_ball_tree(doc_ids, impacts, leaf_size)
            for searcher in searchers.values():
                searcher.visit(tree)
        hits = [
            (query_id, *hit)
            for query_id, searcher in searchers.items()
            for hit in searcher.results()
        ]
        yield pa.record_batch(
            list(np.array(hits, np.int64).reshape(-1, 3).T),
            names=["query", "doc_id", "score"],
        )

    return docs.select("doc_id", "norm", "terms", "counts").mapInArrow(
        search_partition, _HITS_SCHEMA
    )


def _iter_impact_vectors(
    batches: Iterable[pa.RecordBatch], scoring: BM25Scoring
) -> Iterator[tuple[np.ndarray, Vectors]]:
    """Yield document ids and impact vectors in chunks sized for one ball tree."""
    for batch in filter(len, batches):
        tree_ids = batch["terms"].offsets.to_numpy()[:-1] // _MAX_TREE_ENTRIES
        boundaries = [0, *(np.flatnonzero(np.diff(tree_ids)) + 1).tolist(), len(batch)]
        for chunk in (
            batch[start:end] for start, end in zip(boundaries, boundaries[1:])
        ):
            sizes = chunk["terms"].value_lengths().to_numpy()
            terms, counts = (
                chunk[name].flatten().to_numpy().astype(np.int64)
                for name in ("terms", "counts")
            )
            impacts = scoring.impacts(
                counts, np.repeat(chunk["norm"].to_numpy(), sizes)
            )
            yield chunk["doc_id"].to_numpy(), Vectors(
                sizes_to_offsets(sizes), terms, impacts
            )
