"""Compute prefix signatures from texts using corpus-wide shingle document frequencies.

A corpus has about as many shingles as words, so they are shuffled as packed arrays instead of rows:

1. Each block (a few megabytes of text) emits one frequency request per distinct shingle, hash
   partitioned into buckets. Even a shingle in a third of all documents costs one entry per block.
2. Each bucket sums the counts and responds only for shingles that occur in multiple documents.
3. Each block uses the responses to compute the signatures of its documents.

An entry packs a shingle's upper 48 bits with a 16-bit tag. Shingles that collide on those bits are
counted together, which can only add candidates.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from eventdock.llm.batches import iter_slices, texts_to_buffers
from eventdock.llm.prefixes import min_overlap, signatures
from eventdock.llm.shingles import first_occurrence_mask, shingle_sets

BLOCK_BYTES = 6 << 20

# Approximate bytes of input text whose shingles go to each bucket.
BUCKET_BYTES = 4 << 20

# The tag holds the index of the only document in the block that contains the shingle or, if the
# _SEVERAL bit is set, the number of documents in the block that contain it.
_TAG = np.uint64(0xFFFF)
_SEVERAL = np.uint64(0x8000)

# Requests and responses carry entries. Each block also emits a metadata message that lists its
# documents, with entries that map shingles shared within the block to those documents.
_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "entries": pa.binary(),
        "frequencies": pa.binary(),
        "documents": pa.list_(
            pa.struct(
                {
                    "doc_id": pa.int64(),
                    "n_shingles": pa.int64(),
                    "fingerprint": pa.binary(),
                }
            )
        ),
    }
)
_PROFILE_SCHEMA = pa.schema(
    [
        *_MESSAGE_SCHEMA.field("documents").type.value_type,
        ("signatures", pa.list_(pa.int64())),
        ("misses", pa.list_(pa.int32())),
    ]
)


def profiles(
    texts: DataFrame, threshold: Fraction, width: int, class_limits: tuple[int, int]
) -> DataFrame:
    """Return ``n_shingles``, ``fingerprint``, ``signatures`` and ``misses`` for each ``doc_id``.

    The fingerprint is a 128-bit hash of the shingle set, or null if the set is empty. Documents
    with too many unique shingles to meet the similarity threshold have no signatures.
    """
    (n_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max((n_bytes or 0) // BUCKET_BYTES, 4 * n_partitions)

    def compute_block_signatures(messages: pa.Table) -> pa.Table:
        return _compute_signatures(messages, threshold, class_limits)

    # Sort so that a retried task produces the same blocks regardless of input row order.
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    return (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_emit_frequency_requests, width=width, n_buckets=n_buckets),
            message_schema,
        )
        .groupBy("bucket")
        .applyInArrow(_count_shingle_frequencies, message_schema)
        .groupBy("block")
        .applyInArrow(compute_block_signatures, from_arrow_schema(_PROFILE_SCHEMA))
    )


def _emit_frequency_requests(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], BLOCK_BYTES)
    )
    for block_id, docs in enumerate(blocks, TaskContext.get().partitionId() << 32):
        doc_shingles = shingle_sets(docs["text"], width)
        sizes = list(map(len, doc_shingles))
        doc_indices = np.repeat(np.arange(len(doc_shingles), dtype=np.uint64), sizes)
        entries = np.sort(np.concatenate(doc_shingles) & ~_TAG | doc_indices)
        first_indices = np.flatnonzero(first_occurrence_mask(entries & ~_TAG))
        counts = np.diff(first_indices, append=len(entries))
        request_entries, is_shared = entries[first_indices], counts > 1
        tags = _SEVERAL | counts[is_shared].astype(np.uint64)
        request_entries[is_shared] = request_entries[is_shared] & ~_TAG | tags

        fingerprints = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in doc_shingles
        ]
        metadata = {
            "bucket": -1 - block_id,
            "block": block_id,
            "entries": entries[np.repeat(is_shared, counts)].tobytes(),
            "documents": list(zip(docs["doc_id"].to_pylist(), sizes, fingerprints)),
        }
        buckets = (request_entries >> np.uint64(32)) * np.uint64(
            n_buckets
        ) >> np.uint64(32)
        starts = np.flatnonzero(first_occurrence_mask(buckets))
        requests = [
            {"bucket": bucket, "block": block_id, "entries": chunk.tobytes()}
            for bucket, chunk in zip(
                buckets[starts].tolist(), np.split(request_entries, starts[1:])
            )
        ]
        yield pa.RecordBatch.from_pylist([metadata, *requests], _MESSAGE_SCHEMA)


def _count_shingle_frequencies(messages: pa.Table) -> pa.Table:
    if messages["bucket"][0].as_py() < 0:
        return messages
    entries, offsets = _unpack(messages["entries"], np.uint64)
    counts = np.where(entries & _SEVERAL, entries & (_TAG ^ _SEVERAL), 1)
    _, shingle_indices = np.unique(entries & ~_TAG, return_inverse=True)
    frequencies = (
        np.bincount(shingle_indices, counts)
        .clip(max=2**32 - 1)
        .astype(np.uint32)[shingle_indices]
    )

    shared_indices = np.flatnonzero(frequencies > 1)
    indices_by_block = np.split(
        shared_indices, np.searchsorted(shared_indices, offsets[1:-1])
    )
    responses = [
        {
            "block": block_id,
            "entries": entries[indices].tobytes(),
            "frequencies": frequencies[indices].tobytes(),
        }
        for block_id, indices in zip(messages["block"].to_pylist(), indices_by_block)
        if len(indices)
    ]
    return pa.Table.from_pylist(responses, _MESSAGE_SCHEMA)


def _compute_signatures(
    messages: pa.Table, threshold: Fraction, class_limits: tuple[int, int]
) -> pa.Table:
    is_metadata = pc.is_valid(messages["documents"])
    metadata = messages.filter(is_metadata)
    responses = messages.filter(pc.invert(is_metadata))
    response_entries, _ = _unpack(responses["entries"], np.uint64)
    order = np.argsort(response_entries)
    sorted_entries = response_entries[order]
    frequencies = _unpack(responses["frequencies"], np.uint32)[0][order]

    entries = np.concatenate(
        [
            sorted_entries[sorted_entries & _SEVERAL == 0],
            _unpack(metadata["entries"], np.uint64)[0],
        ]
    )
    tokens = entries & ~_TAG
    doc_indices = (entries & _TAG).astype(np.uint16)
    frequencies = frequencies[np.searchsorted(sorted_entries, tokens)]

    documents = metadata["documents"][0].as_py()
    ends = np.cumsum(np.bincount(doc_indices, minlength=len(documents)))
    for document, indices in zip(
        documents, np.split(np.argsort(doc_indices, kind="stable"), ends)
    ):
        size = document["n_shingles"]
        if len(indices) and len(indices) >= min_overlap(size, threshold):
            result = signatures(
                tokens[indices], frequencies[indices], size, threshold, class_limits
            )
            document["signatures"], document["misses"] = result
    return pa.Table.from_pylist(documents, _PROFILE_SCHEMA)


def _unpack(packed: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = texts_to_buffers(packed.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
