"""Store a corpus as one concatenated array of token ids, with Elias-Fano document boundaries.

The array is split at document boundaries into segments of a few megabytes. The output folder holds
two tables. Spark writes and commits both, so any file system works and failed tasks leave no
partial output:

``segments``, ordered by ``part`` and ``offset``
    ``ids``         token ids as little-endian unsigned integers of ``id_bytes`` (2 or 4) bytes
    ``boundaries``  Elias-Fano encoded document start offsets, followed by the final end offset
    ``doc_ids``     Elias-Fano encoded ``doc_id - first_doc_id``; documents with null ids come last
    ``offset``      token offset of the segment within its partition
``parts``
    ``part_start``  token offset of the partition within the whole array

Neither table stores a plain offset per document: a boundary takes about 2 + log2(mean length) bits.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmart.llm import elias_fano
from labmart.llm.elias_fano import EliasFano
from labmart.llm.texts import ship_package_to_workers, iter_slices
from labmart.llm.tokenizing import text_encoder
from labmart.operators.joins import broadcast_if_small

SEGMENT_TEXT_BYTES = 4 * 1024**2
MAX_DOCUMENTS_PER_SEGMENT = 65_536

_SEGMENT_SCHEMA = (
    "part int, offset long, n_tokens long, first_doc_id long, last_doc_id long, id_bytes long,"
    " ids binary, boundaries binary, doc_ids binary"
)
# Rows are large, so the writer must check the page and row group sizes after every row.
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 1024**2),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Segment:
    """A stored segment. ``segment[n]`` returns the token ids of its n-th document."""

    ids: np.ndarray
    boundaries: EliasFano
    doc_ids: EliasFano
    first_doc_id: int

    @staticmethod
    def of(row: dict) -> "Segment":
        token_ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
        sequences = EliasFano(row["boundaries"]), EliasFano(row["doc_ids"])
        return Segment(token_ids, *sequences, row["first_doc_id"] or 0)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        start, end = self.boundaries.between(number, number + 2)
        return self.ids[start:end]

    def numbers_of(self, doc_id: int) -> range:
        """Return the indices within this segment of the documents with ``doc_id``."""
        delta = doc_id - self.first_doc_id
        return range(
            bisect_left(self.doc_ids, delta), bisect_right(self.doc_ids, delta)
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    segment_bytes: int = SEGMENT_TEXT_BYTES,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write in ascending ``doc_id`` order.

    ``folder`` must not exist, and every executor must be able to read ``tokenizer_path``. A segment
    holds about ``segment_bytes`` of text, or one longer document.

    A null or empty text is encoded as just ``end_id``. Every row is written, including duplicates.
    Null ids sort last, and rows with the same id are ordered by their text hash. Other columns are
    ignored, and empty input produces a folder with no segments.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            for rows in iter_slices(
                batch["text"], segment_bytes, MAX_DOCUMENTS_PER_SEGMENT
            ):
                segment = _encode_segment(batch[rows], offset, tokenizer_path, end_id)
                offset += segment["n_tokens"][0].as_py()
                yield segment

    ship_package_to_workers()
    # The last key acts as a salt, so a heavily duplicated row can spread across partitions.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    segments = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
        .mapInArrow(encode_batches, _SEGMENT_SCHEMA)
    )
    segments.write.options(**_WRITER_OPTIONS).parquet(f"{folder}/segments")

    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    parts = (
        _read_segments(documents.sparkSession, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select("part", part_start.alias("part_start"))
    )
    parts.write.parquet(f"{folder}/parts")


def read_token_files(
    spark: SparkSession, folder: str, doc_id: int | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. If ``doc_id`` is given,
    only segments whose id range covers it are read, and only its own boundaries are decoded.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                (row,) = batch.slice(index, 1).to_pylist()
                segment = Segment.of(row)
                doc_indices = (
                    range(len(segment))
                    if doc_id is None
                    else segment.numbers_of(doc_id)
                )
                yield _unpack_segment(
                    segment, doc_indices, row["part_start"] + row["offset"]
                )

    ship_package_to_workers()
    segments = _read_segments(spark, folder)
    if doc_id is not None:
        in_id_range = F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
        segments = segments.filter(in_id_range)
    parts = broadcast_if_small(spark.read.parquet(f"{folder}/parts"))
    return segments.join(parts, "part").mapInArrow(
        decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def _encode_segment(
    batch: pa.RecordBatch, offset: int, tokenizer_path: str, end_id: int
) -> pa.RecordBatch:
    encoder = text_encoder(tokenizer_path)
    token_ids, starts = encoder.encode(batch["text"])
    id_bytes = 2 if max(encoder.largest_id, end_id) < 2**16 else 4
    token_ids = np.insert(token_ids.astype(f"<u{id_bytes}"), starts[1:], end_id)
    doc_ids = batch["doc_id"].drop_null().to_numpy().view(np.uint64)
    return pa.record_batch(
        {
            "part": batch["part"][:1],
            "offset": [offset],
            "n_tokens": [len(token_ids)],
            "first_doc_id": batch["doc_id"][:1],
            "last_doc_id": batch["doc_id"].slice(max(len(doc_ids) - 1, 0), 1),
            "id_bytes": [id_bytes],
            "ids": [token_ids.tobytes()],
            "boundaries": [elias_fano.encode(starts + np.arange(len(starts)))],
            "doc_ids": [elias_fano.encode(doc_ids - doc_ids[:1])],
        }
    )


def _unpack_segment(
    segment: Segment, doc_indices: range, segment_start: int
) -> pa.RecordBatch:
    bounds = segment.boundaries.between(doc_indices.start, doc_indices.stop + 1).astype(
        np.int64
    )
    deltas = segment.doc_ids.between(
        doc_indices.start, min(doc_indices.stop, len(segment.doc_ids))
    )
    doc_ids = pa.array(deltas.view(np.int64) + segment.first_doc_id)
    token_ids = segment.ids[bounds[0] : bounds[-1]].astype("<u4")
    byte_offsets = pa.array(4 * (bounds - bounds[0]), pa.int32()).buffers()[1]
    return pa.record_batch(
        {
            "doc_id": pa.concat_arrays(
                [doc_ids, pa.nulls(len(doc_indices) - len(doc_ids), pa.int64())]
            ),
            "start": segment_start + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(doc_indices),
                [None, byte_offsets, pa.py_buffer(token_ids)],
            ),
        }
    )
