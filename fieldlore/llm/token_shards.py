"""Store a tokenized corpus as compressed shards that can be searched without decoding the tokens.

The corpus is one stream of token ids, with documents sorted by ``doc_id`` and terminated by an end
id. Each shard stores whole documents in one wavelet matrix, written as a single Zstandard frame:

=================  ==========================================================================
header             ``WAVEMAT1``, then the document, token and distinct token counts (uint64)
per document       ``doc_id``, token count, and a flag set to 1 if the id is null (int64)
bit planes         see ``wavelet``
alphabet           the distinct token ids in ascending order (uint32)
=================  ==========================================================================

All numbers are little-endian. The ``manifest`` Parquet table in the same folder is written last and
records each shard's offset in the stream. Readers open only the shards it lists.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlore.llm.corpus import KEY, with_document_key
from fieldlore.llm.encoding import Encoder
from fieldlore.llm.manifests import (
    commit_manifest,
    read_manifest,
    prepare_output_folder,
)
from fieldlore.llm.wavelet import WaveletMatrix
from fieldlore.llm.workers import WorkerLocal, slice_by_bytes
from fieldlore.operators.sequences import with_running_total
from fieldlore.scratch import materialize
from fieldlore.session import get_shuffle_partitions
from fieldlore.sources.tasks import (
    get_file,
    put_file,
    pickle_module_by_value,
    resolve_task_folder,
)

SHARD_TOKENS = 1 << 22

_ENCODE_BATCH_SIZE = 24 << 20
_MAGIC = b"WAVEMAT1"
_HEADER = "<8s3Q"
_MANIFEST_SCHEMA = "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, bytes long"


class Shard(NamedTuple):
    """A shard's document ids, document boundary offsets (``bounds``) and token ids."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard to its compressed file format."""
        tokens = self.tokens
        header = struct.pack(
            _HEADER, _MAGIC, len(self.doc_ids), tokens.size, len(tokens.alphabet)
        )
        columns = [
            self.doc_ids.fill_null(0),
            np.diff(self.bounds),
            self.doc_ids.is_null(),
        ]
        arrays = np.array(columns, "<i8"), tokens.packed, tokens.alphabet
        content = b"".join([header, *(array.tobytes() for array in arrays)])
        return zstandard.ZstdCompressor(level=3, write_checksum=True).compress(content)

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard file, raising an error if it is corrupt."""
        raw = zstandard.decompress(content)
        magic, n_docs, n_tokens, n_symbols = struct.unpack_from(_HEADER, raw)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        body = np.frombuffer(raw, np.uint8, offset=struct.calcsize(_HEADER))
        doc_metadata, packed, alphabet = np.split(
            body, [24 * n_docs, len(body) - 4 * n_symbols]
        )
        doc_ids, lengths, is_null = doc_metadata.view("<i8").reshape(3, -1)
        tokens = WaveletMatrix(n_tokens, alphabet.view("<u4"), packed)
        return cls(
            pa.array(doc_ids, mask=is_null > 0), np.append(0, lengths.cumsum()), tokens
        )


def _fill_shards(
    documents: Iterable[tuple[int, bytes]], shard_tokens: int
) -> Iterator[Shard]:
    def build_shard() -> Shard:
        tokens = WaveletMatrix.of(np.frombuffer(stream, "<u4"))
        return Shard(pa.array(doc_ids, pa.int64()), np.array(bounds), tokens)

    doc_ids, bounds, stream = [], [0], bytearray()
    for doc_id, token_ids in documents:
        doc_ids.append(doc_id)
        stream += token_ids
        bounds.append(len(stream) // 4)
        if bounds[-1] >= shard_tokens:
            yield build_shard()
            doc_ids, bounds, stream = [], [0], bytearray()
    if doc_ids:
        yield build_shard()


def _document_encoder(
    spark: SparkSession, tokenizer: str | Path, end_id: int
) -> Callable:
    """Return an executor-side encoder yielding each ``doc_id`` and its packed tokens plus ``end_id``."""
    encoder = WorkerLocal(spark, Encoder, Path(tokenizer).read_text(encoding="utf-8"))
    end_token = struct.pack("<I", end_id)

    def encode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            for part in slice_by_bytes(batch["text"], _ENCODE_BATCH_SIZE):
                encoded_docs = (
                    ids + end_token for ids in encoder.get().encode(batch["text"][part])
                )
                yield from zip(batch["doc_id"][part].to_pylist(), encoded_docs)

    return encode_batches


def stored_lengths(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens`` as stored in a shard, including the end id."""
    encode_batches = _document_encoder(docs.sparkSession, tokenizer, end_id=0)

    def compute_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.array(
                [len(ids) // 4 for _, ids in encode_batches([batch])], pa.int64()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": lengths})

    texts_df = with_document_key(docs).select("doc_id", col("text").cast("binary"))
    return texts_df.mapInArrow(compute_lengths, "doc_id long, n_tokens long")


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: str | Path,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode every row with a tokenizers file, write shards to ``folder``, and return the manifest.

    A shard is flushed once it reaches ``shard_tokens``. Documents are never split, so a very long
    text produces a larger shard. Null and empty texts encode to just ``end_id``. Null ids sort first.
    Duplicate rows are kept, and rows with the same id are ordered deterministically. Other columns
    are ignored. Empty input produces an empty manifest. Fails if ``folder`` already has a manifest.
    """
    spark = docs.sparkSession
    output_dir = prepare_output_folder(spark, folder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))
    encode_batches = _document_encoder(spark, tokenizer, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, shard in enumerate(
            _fill_shards(encode_batches(batches), shard_tokens)
        ):
            file_name = (
                f"shard-{TaskContext.get().partitionId():07d}-{shard_index:07d}.wm.zst"
            )
            put_file(output_dir, file_name, content := shard.to_bytes())
            first_id = shard.doc_ids[0].as_py()
            last_id = shard.doc_ids[-1].as_py()
            entry = (
                file_name,
                first_id,
                last_id,
                len(shard.doc_ids),
                shard.tokens.size,
                len(content),
            )
            yield pa.record_batch([[value] for value in entry], arrow_schema)

    sorted_df = (
        with_document_key(docs)
        .repartitionByRange(get_shuffle_partitions(spark), *KEY)
        .sortWithinPartitions(*KEY)
        .select("doc_id", col("text").cast("binary"))
    )
    manifest_df = materialize(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    return commit_manifest(
        with_running_total(manifest_df, ["file"], "n_tokens", "start"), folder
    )


def _query_shards(
    manifest_df: DataFrame,
    folder: str,
    query_fn: Callable[[Shard, int], list],
    schema: str,
) -> DataFrame:
    """Load each manifest shard on an executor and return the columns from ``query_fn(shard, start)``."""
    input_dir = resolve_task_folder(manifest_df.sparkSession, folder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard.from_bytes(get_file(input_dir, entry["file"]))
            yield pa.record_batch(query_fn(shard, entry["start"]), arrow_schema)

    return manifest_df.select("file", "start").mapInArrow(read_partition, schema)


def read_token_shards(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or a binary column of little-endian uint32 values if ``packed`` is set.
    """

    def decode_documents(shard: Shard, start: int) -> list:
        stream = shard.tokens.decode().view("<i4")
        if packed:
            buffers = [
                None,
                pa.py_buffer((4 * shard.bounds).astype("<i4")),
                pa.py_buffer(stream),
            ]
            token_ids = pa.Array.from_buffers(pa.binary(), len(shard.doc_ids), buffers)
        else:
            token_ids = pa.ListArray.from_arrays(shard.bounds, stream)
        return [
            shard.doc_ids,
            start + shard.bounds[:-1],
            np.diff(shard.bounds),
            token_ids,
        ]

    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    return _query_shards(read_manifest(spark, folder), folder, decode_documents, schema)


def read_token_range(
    spark: SparkSession, folder: str, range_start: int, range_end: int
) -> DataFrame:
    """Read the ``token_id`` at each ``position`` in ``[range_start, range_end)``.

    Only shards that overlap the range are opened, and only the requested positions are decoded.
    """

    def decode_range(shard: Shard, start: int) -> list:
        offsets = np.arange(
            max(range_start - start, 0), min(range_end - start, shard.tokens.size)
        )
        return [start + offsets, shard.tokens.access(offsets).view("<i4")]

    overlaps = (col("start") < range_end) & (
        col("start") + col("n_tokens") > range_start
    )
    manifest_df = read_manifest(spark, folder).where(overlaps)
    return _query_shards(
        manifest_df, folder, decode_range, "position long, token_id int"
    )


def token_frequencies(
    spark: SparkSession, folder: str, token_ids: Sequence[int]
) -> DataFrame:
    """Count the ``occurrences`` of each ``token_id``, using two rank queries per bit plane per shard."""
    distinct_ids = sorted(set(token_ids))

    def count_occurrences(shard: Shard, _start: int) -> list:
        return [
            distinct_ids,
            [shard.tokens.count(token_id) for token_id in distinct_ids],
        ]

    counts_df = _query_shards(
        read_manifest(spark, folder), folder, count_occurrences, "token_id int, n long"
    )
    return counts_df.groupBy("token_id").agg(F.sum("n").alias("occurrences"))


def find_token(spark: SparkSession, folder: str, token_id: int) -> DataFrame:
    """Return the ``doc_id``, document ``offset`` and stream ``position`` of each token occurrence."""

    def locate_occurrences(shard: Shard, start: int) -> list:
        offsets = shard.tokens.locate(token_id)
        doc_indices = np.searchsorted(shard.bounds, offsets, side="right") - 1
        return [
            shard.doc_ids.take(doc_indices),
            offsets - shard.bounds[doc_indices],
            start + offsets,
        ]

    schema = "doc_id long, offset long, position long"
    return _query_shards(
        read_manifest(spark, folder), folder, locate_occurrences, schema
    )


pickle_module_by_value(__name__)
