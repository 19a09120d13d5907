"""Store a corpus as compressed token id files with random access to individual documents::

    <folder>/tokens/<part>-<n>.zst   token ids in the ``token_frames`` format; file names sort in corpus order
    <folder>/documents               index table mapping each ``doc_id`` to its ``file`` and ``row``
    <folder>/files                   table of each file's global token offset (``start``); written last

Documents are range-partitioned by id, and each task encodes and writes its own partition. A file is renamed
to its final path only when complete, and a retried task writes identical bytes, so writes tolerate executor loss.
Tasks open the files through PyArrow, so the folder must be on a mounted disk, HDFS, S3, GCS or Azure.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from survey_lake.llm.texts import pieces
from survey_lake.llm.token_encoding import CachingEncoder
from survey_lake.llm.token_frames import FrameReader, FrameWriter
from survey_lake.operators.ordered import scan_groups, sum_before
from survey_lake.sources.files import get_last_file_name, make_folder, qualify_path

_LOCATION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "file": pa.string(),
        "row": pa.int32(),
        "n_tokens": pa.int64(),
    }
)
_READ_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
# Approximate number of bytes of text or token ids that a task buffers at a time.
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class TokenFileLayout:
    """Frame and file size settings. Smaller frames make random reads cheaper; larger frames compress better.

    A file is closed once it reaches ``file_tokens`` or ``file_documents``. ``level`` is the Zstandard
    compression level.
    """

    frame_tokens: int = 1 << 14
    file_tokens: int = 1 << 28
    file_documents: int = 1 << 18
    level: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.frame_tokens <= 1 << 28:
            raise ValueError("a frame must hold between 1 and 2 ** 28 tokens")


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    eos_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    ``tokenizer`` is a JSON definition from ``read_tokenizer``. Ids are stored in two bytes if they all fit,
    otherwise four. Returns one row per ``file`` with its ``n_documents``, ``n_tokens`` and ``start``.

    A null or empty text produces only ``eos_id``, and invalid UTF-8 bytes are replaced. Rows with a null id
    sort first. Rows with duplicate ids are all written, ordered by text hash, so the order is independent
    of partitioning. A very long text must fit in a single task's memory. Empty input writes no token files.
    """
    spark = docs.sparkSession
    if not 0 <= eos_id < 1 << 32:
        raise ValueError("the end id must fit 32 bits")
    if get_last_file_name(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, f"{folder}/tokens")
    width = 2 if max(CachingEncoder(tokenizer).greatest_id, eos_id) < 1 << 16 else 4
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": tokenizer})
    address = _resolve_arrow_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_files(
            _encode_documents(batches, tokenizer_broadcast, eos_id),
            address,
            width,
            layout,
        )

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("long"),
            F.xxhash64(text).alias("version"),
            text.alias("text"),
        )
        .repartitionByRange("doc_id", "version")
        .sortWithinPartitions("doc_id", "version", "text")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )
    sorted_docs.mapInArrow(
        write_partition, from_arrow_schema(_LOCATION_SCHEMA)
    ).write.parquet(f"{folder}/documents")

    aggregates = F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    files = spark.read.parquet(f"{folder}/documents").groupBy("file").agg(*aggregates)
    scan_groups(files, [], ["file"], start=sum_before("n_tokens")).write.parquet(
        f"{folder}/files"
    )
    return spark.read.parquet(f"{folder}/files")


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens``, and ``ids`` as little-endian uint32.

    If ``doc_ids`` (a DataFrame with a ``doc_id`` column) is given, only the files and frames of those documents
    are read; null, duplicate and unknown ids in it are ignored. Reading a corrupt frame fails the job.
    """
    files = spark.read.parquet(f"{folder}/files").select("file", "start")
    address = _resolve_arrow_path(spark, folder)
    n_files = files.count()
    if doc_ids is not None:
        locations = spark.read.parquet(f"{folder}/documents").join(
            doc_ids.select("doc_id").distinct(), "doc_id"
        )
        files = files.join(
            locations.groupBy("file").agg(
                F.sort_array(F.collect_list("row")).alias("rows")
            ),
            "file",
        )
    # Each row represents a whole file, so set the partition count from the file count rather than the row size.
    return files.repartition(n_files or 1).mapInArrow(
        partial(_read_files, address=address), from_arrow_schema(_READ_SCHEMA)
    )


def _resolve_arrow_path(spark: SparkSession, folder: str) -> str:
    """Return the URI of the token file directory in a form PyArrow accepts."""
    return re.sub(r"^s3[an]:", "s3:", qualify_path(spark, f"{folder}/tokens"))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def _encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer_broadcast: Broadcast, eos_id: int
) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """Yield each row's partition id, document id and token ids."""
    # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves its word cache.
    if "encoder" not in tokenizer_broadcast.value:
        tokenizer_broadcast.value["encoder"] = CachingEncoder(
            tokenizer_broadcast.value["definition"]
        )
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in pieces(batch["text"], _BATCH_BYTES, len(batch))
    ):
        encoded = tokenizer_broadcast.value["encoder"].encode(chunk["text"])
        ends = encoded.offsets.to_numpy()[1:]
        ids = np.insert(encoded.values.to_numpy(), ends, eos_id)
        documents = np.split(ids, ends[:-1] + np.arange(1, len(ends)))
        yield from zip(
            chunk["part"].to_pylist(), chunk["doc_id"].to_pylist(), documents
        )


def _write_files(
    documents: Iterator[tuple[int, int | None, np.ndarray]],
    address: str,
    width: int,
    layout: TokenFileLayout,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents to token files and yield each document's location."""
    fs, folder = FileSystem.from_uri(address)
    for file_index, first_doc in enumerate(documents):
        file_name = f"{first_doc[0]:08d}-{file_index:06d}.zst"
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        locations = []
        with fs.open_output_stream(temp_path, compression=None) as stream:
            writer = FrameWriter(stream, width, layout.frame_tokens, layout.level)
            for _, doc_id, ids in chain([first_doc], documents):
                locations.append((doc_id, file_name, writer.n_documents, len(ids)))
                writer.add(doc_id, ids)
                if (
                    writer.n_tokens >= layout.file_tokens
                    or writer.n_documents >= layout.file_documents
                ):
                    break
            writer.finish()
        fs.move(temp_path, f"{folder}/{file_name}")
        yield _to_record_batch(locations, _LOCATION_SCHEMA)


def _read_files(
    batches: Iterable[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    """Read the documents listed in ``rows`` from each ``file``, or all documents if that column is absent."""
    fs, folder = FileSystem.from_uri(address)
    buffered_rows, buffered_bytes = [], 0
    for file in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_file(f"{folder}/{file['file']}") as stream:
            reader = FrameReader(stream, file["file"])
            for row in file.get("rows", range(len(reader.doc_ids))):
                ids = reader.ids(row).astype("<u4")
                buffered_rows.append(
                    (
                        reader.doc_ids[row],
                        file["start"] + reader.starts[row],
                        len(ids),
                        ids.tobytes(),
                    )
                )
                buffered_bytes += ids.nbytes + 256
                if buffered_bytes >= _BATCH_BYTES:
                    yield _to_record_batch(buffered_rows, _READ_SCHEMA)
                    buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield _to_record_batch(buffered_rows, _READ_SCHEMA)
