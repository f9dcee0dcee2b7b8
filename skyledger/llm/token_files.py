"""Read and write a tokenized corpus as Simple-8b encoded binary shard files.

A shard is a sequence of little-endian 64-bit integers::

    magic, document count D, block count B, word count W, escape word count E
    D document ids
    D + 1 document offsets into the blocks
    B + 1 block offsets into each of the token ids, the words and the escape words
    W words, then E escape words

A block holds up to ``BLOCK_IDS`` token ids from one document. A Parquet manifest lists the shards in order.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.documents import KEY_COLUMNS, rank_to_id, key_columns
from skyledger.llm.simple8b import decode_ids, encode_ids
from skyledger.llm.text import (
    chunk_slices,
    sizes_to_offsets,
    concat_ranges,
    slices_by_size,
)
from skyledger.llm.token_ids import CACHE_BITS, CachedTokenizer
from skyledger.operators.batches import cache_per_worker
from skyledger.operators.ranking import with_offsets
from skyledger.sources.scratch import materialize
from skyledger.sources.sizing import shuffle_partitions
from skyledger.sources.store import Store

BLOCK_IDS = 512
SHARD_IDS = 2**24
MAGIC = b"TOKS8B01"

_OUTPUT = "tokens"
_IDS_PER_BATCH = 2**19


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    eos_token_id: int,
    *,
    shard_ids: int = SHARD_IDS,
    cache_bits: int = CACHE_BITS,
) -> DataFrame:
    """Tokenize each full ``text``, write the token ids in ascending ``doc_id`` order and return the manifest.

    ``eos_token_id`` is appended to each document, and no other special tokens are added. Tasks write
    shards of about ``shard_ids`` token ids directly to ``folder``, which must be accessible to PyArrow.
    Task retries are safe because each attempt uses unique file names and only files listed in the
    manifest are read. The new corpus atomically replaces the previous one in that folder.

    Null or empty text produces only ``eos_token_id``. Every row is written, including duplicates. Ties on
    ``doc_id`` are broken by a hash of the text, and null ids sort last. Other columns are ignored. An empty
    input yields an empty manifest. Each text is encoded in full and needs about 30 times its size in memory.
    """
    store = Store(docs.sparkSession, folder)
    get_tokenizer = cache_per_worker(
        docs.sparkSession, CachedTokenizer, tokenizer_json, cache_bits
    )
    texts = docs.select(*key_columns(), F.coalesce("text", F.lit("")).alias("text"))
    sorted_texts = texts.repartitionByRange(*KEY_COLUMNS).sortWithinPartitions(
        *KEY_COLUMNS
    )
    with store.publish(_OUTPUT) as version:
        store.files.make_folder(f"{version.path}/shards")
        shards_uri = store.files.uri(f"{version.path}/shards")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_index, shard in enumerate(
                _encode_shards(batches, get_tokenizer(), eos_token_id, shard_ids)
            ):
                file_name = f"{TaskContext.get().partitionId():07d}-{shard_index:05d}-{uuid.uuid4().hex[:12]}.s8b"
                filesystem, path = _resolve_path(shards_uri, file_name)
                with filesystem.open_output_stream(path) as stream:
                    shard.write(stream)
                yield pa.record_batch(
                    {
                        "file": [file_name],
                        "documents": [len(shard.doc_ranks)],
                        "ids": [shard.id_count],
                    }
                )

        # Materialize immediately, since recomputing this DataFrame would write the shards again.
        shard_files = materialize(
            sorted_texts.mapInArrow(
                write_partition, "file string, documents bigint, ids bigint"
            )
        )
        manifest = with_offsets(shard_files, ["file"], weight="ids").selectExpr(
            *shard_files.columns, "preceding AS start"
        )
        return version.write_table(manifest, "manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest corpus that ``write_tokens`` wrote to ``folder`` as ``doc_id``, ``start`` and ``ids``.

    ``start`` is the document's token offset within the corpus, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers.
    """
    store = Store(spark, folder)
    version = store.latest(_OUTPUT)
    shards_uri = store.files.uri(f"{version.path}/shards")
    manifest = version.table("manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            filesystem, path = _resolve_path(shards_uri, entry["file"])
            with filesystem.open_input_file(path) as stream:
                shard = Shard.parse(stream.read())
            for doc_slice in slices_by_size(
                np.diff(shard.id_offsets[shard.doc_blocks]), _IDS_PER_BATCH
            ):
                ids, offsets = shard.decode(doc_slice.start, doc_slice.stop)
                serialized_ids = [
                    part.tobytes()
                    for part in np.split(ids.astype("<u4"), offsets[1:-1] - offsets[0])
                ]
                columns = [
                    shard.doc_ranks[doc_slice],
                    entry["start"] + offsets[:-1],
                    serialized_ids,
                ]
                yield pa.record_batch(columns, ["doc_rank", "start", "ids"])

    num_partitions = max(1, min(manifest.count(), shuffle_partitions(manifest)))
    decoded = manifest.repartition(num_partitions).mapInArrow(
        read_partition, "doc_rank bigint, start bigint, ids binary"
    )
    return decoded.select(rank_to_id("doc_rank").alias("doc_id"), "start", "ids")


@dataclass(frozen=True)
class Shard:
    """The sections of a shard file, with fields declared in on-disk order."""

    doc_ranks: np.ndarray
    doc_blocks: np.ndarray
    id_offsets: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    @classmethod
    def encode(
        cls, doc_ranks: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> "Shard":
        """Build a shard from concatenated token ids and the offsets that delimit each document."""
        block_counts = -(-np.diff(offsets) // BLOCK_IDS)
        block_offsets = np.append(
            np.repeat(offsets[:-1], block_counts)
            + BLOCK_IDS * concat_ranges(0, block_counts),
            len(ids),
        )
        main, escapes = encode_ids(ids, block_offsets)
        return cls(
            doc_ranks,
            sizes_to_offsets(block_counts),
            block_offsets,
            main.offsets,
            escapes.offsets,
            main.words,
            escapes.words,
        )

    @classmethod
    def concatenate(cls, shards: list["Shard"]) -> "Shard":
        ranks, *offsets, words, escapes = zip(
            *(vars(shard).values() for shard in shards)
        )
        merged_offsets = [
            sizes_to_offsets(np.concatenate([np.diff(part) for part in parts]))
            for parts in offsets
        ]
        return cls(
            np.concatenate(ranks),
            *merged_offsets,
            np.concatenate(words),
            np.concatenate(escapes),
        )

    @classmethod
    def parse(cls, content: bytes) -> "Shard":
        if content[:8] != MAGIC:
            raise ValueError("not a token shard")
        num_docs, num_blocks, num_words, num_escapes = np.frombuffer(
            content, "<i8", 4, 8
        )
        section_offsets = sizes_to_offsets(
            [5, num_docs, num_docs + 1, *[num_blocks + 1] * 3, num_words, num_escapes]
        )
        if 8 * section_offsets[-1] != len(content):
            raise ValueError("the token shard is not as long as its header says")
        _, *index_sections, words, escapes = np.split(
            np.frombuffer(content, "<i8"), section_offsets[1:-1]
        )
        return cls(*index_sections, words.view("<u8"), escapes.view("<u8"))

    @property
    def id_count(self) -> int:
        return int(self.id_offsets[-1])

    def write(self, stream: pa.NativeFile) -> None:
        counts = np.array(
            [
                len(self.doc_ranks),
                len(self.id_offsets) - 1,
                len(self.words),
                len(self.escapes),
            ]
        )
        stream.write(MAGIC)
        for section in (counts, *vars(self).values()):
            stream.write(np.ascontiguousarray(section, section.dtype.newbyteorder("<")))

    def decode(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and shard-relative offsets of a range of documents, decoding only their blocks."""
        blocks = self.doc_blocks[start : stop + 1]
        word_slice, escape_slice = (
            slice(*offsets[blocks[[0, -1]]])
            for offsets in (self.word_offsets, self.escape_offsets)
        )
        return (
            decode_ids(self.words[word_slice], self.escapes[escape_slice]),
            self.id_offsets[blocks],
        )


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer: CachedTokenizer,
    eos_token_id: int,
    shard_ids: int,
) -> Iterator[Shard]:
    parts: list[Shard] = []
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    ):
        ids, offsets = tokenizer.encode(chunk["text"])
        encoded_with_eos = np.insert(
            ids, offsets[1:], eos_token_id
        ), offsets + np.arange(len(offsets))
        # Copy the ranks so the batch, including its texts, can be freed.
        parts.append(
            Shard.encode(chunk["doc_rank"].to_numpy().copy(), *encoded_with_eos)
        )
        if sum(part.id_count for part in parts) >= shard_ids:
            yield Shard.concatenate(parts)
            parts = []
    if parts:
        yield Shard.concatenate(parts)


def _resolve_path(base_uri: str, file_name: str) -> tuple[FileSystem, str]:
    """Resolve a file under a Hadoop URI to a PyArrow filesystem and path. PyArrow expects ``s3://``, not ``s3a://``."""
    return FileSystem.from_uri(f"{base_uri}/{file_name}".replace("s3a://", "s3://", 1))
