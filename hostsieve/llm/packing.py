"""Pack tokenized documents into fixed-capacity sequences using sum-of-squares bin packing.

Pieces are hash-partitioned into batches of bounded size, so every batch has the corpus's length distribution
and is packed independently. Within a batch, pieces are placed longest first, each into the open sequence that
minimizes the sum of squared counts of open sequences per gap size (remaining capacity). This keeps many gap
sizes available, so later pieces tend to fit exactly. A new sequence is opened only when none has room.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostsieve.llm.token_ids import ByteBpe
from hostsieve.llm.words import arrow_schema, to_record_batch, slices, with_valid_text
from hostsieve.runtime import checkpoint

PIECES_PER_BATCH = 16_384

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Each distinct word is encoded once, so larger slices benefit more from repeated words.
_SLICE_BYTES = 4 * 2**20


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, eos_id: int
) -> DataFrame:
    """Encode each text with the `tokenizer` definition, append `eos_id`, and split into pieces of up to `capacity` tokens.

    Returns one row per piece: `doc_id`, zero-based `piece`, `start` within the document, `length`, and `ids` as
    little-endian 32-bit integers. Only the first piece of a document can be shorter than `capacity`.

    Duplicate rows and rows without a `doc_id` are encoded too, since a mixed corpus repeats rows on
    purpose. A null or empty text yields one piece containing only `eos_id`. Other columns are not read.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)
    output_schema = arrow_schema(_PIECES_SCHEMA)

    def split_document(doc_id: int | None, text_ids: np.ndarray) -> Iterator[tuple]:
        ids = np.append(text_ids, np.uint32(eos_id)).astype("<u4", copy=False)
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(pairwise([0, *ends])):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slices(batches, _SLICE_BYTES):
            encoder = encoder or ByteBpe(tokenizer_broadcast.value)
            documents = zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
            yield to_record_batch(
                [
                    piece
                    for document in documents
                    for piece in split_document(*document)
                ],
                output_schema,
            )

    return with_valid_text(docs.select("doc_id", "text")).mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_batch: int = PIECES_PER_BATCH
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece from `tokenize_into_pieces`. Empty input returns no rows.

    `ids` may be omitted or replaced by a digest if only the layout is needed. Ties go to the smaller gap.
    """
    pieces = checkpoint(pieces.drop("batch", "sequence_id", "offset"))
    num_pieces, max_key_count = (
        pieces.groupBy("doc_id", "piece")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    num_batches = math.ceil((num_pieces or 1) / pieces_per_batch)
    # Duplicate rows hash to the same batch, so salt skewed keys with the row's position in the checkpointed table.
    salt = (
        F.monotonically_increasing_id()
        if (max_key_count or 0) > pieces_per_batch
        else F.lit(0)
    )
    sort_keys = [(name, "ascending") for name in ("doc_id", "piece", "length")]

    def pack_batch(batch: pa.Table) -> pa.Table:
        table = batch.drop_columns("batch").sort_by(sort_keys)
        sequence_ids, offsets = pack_sum_of_squares(
            table["length"].to_numpy(), capacity
        )
        table = table.append_column(
            "sequence_id",
            pa.array(batch["batch"][0].as_py() + sequence_ids * num_batches),
        )
        return table.append_column("offset", pa.array(offsets))

    batched = pieces.withColumn(
        "batch",
        F.pmod(F.xxhash64("doc_id", "piece", salt), F.lit(num_batches)).cast("int"),
    )
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    return (
        batched.repartitionById(num_batches, "batch")
        .groupBy("batch")
        .applyInArrow(pack_batch, schema)
    )


def build_packed_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_pieces` output into one row per sequence: concatenated `ids`, and each piece's `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence ID and offset of each piece. Lengths must be between 1 and `capacity`."""
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    gap_counts = np.zeros(capacity, np.int64)
    open_by_gap, num_sequences = defaultdict(list), 0
    for index in np.argsort(-lengths, kind="stable"):
        length = lengths[index]
        gaps = length + np.flatnonzero(gap_counts[length:])
        if len(gaps):
            # A full sequence is closed, so it does not contribute to the sum of squares.
            cost_deltas = np.where(
                gaps > length, 2 * gap_counts[gaps - length] + 1, 0
            ) - (2 * gap_counts[gaps] - 1)
            gap = gaps[cost_deltas.argmin()]
            sequence_id = open_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap = capacity
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[index], offsets[index] = sequence_id, capacity - gap
        if gap > length:
            open_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
    return sequence_ids, offsets
