"""Pack documents into fixed-length training sequences by concatenating and chunking.

The first pass stages each partition's token ids with their partition-local offsets. Prefix sums over the partition
totals convert these to global offsets, and the second pass splits at every multiple of the sequence length. Only
the last sequence can be short, and assigning positions does not require shuffling the tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    transform,
)

from tradeloom.llm import bpe
from tradeloom.llm.batches import (
    iter_slices,
    lengths_to_offsets,
    cache_per_worker,
    prefer_small_batches,
    sanitize_text,
)
from tradeloom.scratch import stage_as_parquet


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    separator_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per document piece.

    The columns are ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (token offset in the sequence) and ``token_ids``. ``separator_id`` is appended to every
    document, so a null or empty text yields just that token. Long texts span multiple sequences. Every row is packed,
    including duplicates and rows with a null id. Other columns are ignored, and empty input returns an empty result.

    Documents are packed in the row order of ``docs``, so sort or shuffle them first to control the order.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    texts = docs.select(
        col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    # Stage the table so that both passes see the same data, even if a retried task reads its rows in a different order.
    encoded = stage_as_parquet(_encode_partitions(texts, tokenizer_path, separator_id))
    with_offsets = encoded.join(
        broadcast(_partition_offsets(encoded)), "partition"
    ).withColumn("first", col("partition_start") + col("local_offset"))

    seq_len = lit(sequence_length)
    doc_end = col("first") + col("doc_tokens")
    seq_ids = sequence(
        call_function("div", col("first"), seq_len),
        call_function("div", doc_end - 1, seq_len),
    )
    seq_start = col("sequence_id") * seq_len
    piece_start = greatest("first", seq_start)
    start = piece_start - col("first")
    length = least(doc_end, seq_start + seq_len) - piece_start
    return with_offsets.withColumn("sequence_id", explode(seq_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - seq_start).alias("offset"),
        F.slice("token_ids", (start + 1).cast("int"), length.cast("int")).alias(
            "token_ids"
        ),
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Aggregate ``pack`` output into one row per sequence: ``n_tokens``, padded ``token_ids`` and ``boundaries``."""
    piece = struct("offset", "doc_id", "start", "length", "token_ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    padding = array_repeat(
        lit(padding_id), (sequence_length - col("n_tokens")).cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(flatten("pieces.token_ids"), padding).alias("token_ids"),
        transform("pieces", lambda record: record.dropFields("token_ids")).alias(
            "boundaries"
        ),
    )


def _encode_partitions(
    texts: DataFrame, tokenizer_path: str, separator_id: int
) -> DataFrame:
    """Tokenize each document and record its partition id and token offset within that partition."""
    get_encoder = cache_per_worker(
        texts.sparkSession,
        bpe.TextEncoder,
        bpe.read_tokenizer_definition(tokenizer_path),
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            for rows in iter_slices(batch, batch["text_bytes"].to_numpy()):
                token_lists = get_encoder().encode(rows["text"])
                token_ids = np.insert(
                    token_lists.values.to_numpy(),
                    token_lists.offsets.to_numpy()[1:],
                    separator_id,
                )
                offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy() + 1)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "partition": np.full(
                            len(rows), TaskContext.get().partitionId(), np.int32
                        ),
                        "local_offset": token_offset + offsets[:-1],
                        "doc_tokens": np.diff(offsets),
                        "token_ids": pa.ListArray.from_arrays(
                            offsets.astype(np.int32), token_ids
                        ),
                    }
                )
                token_offset += len(token_ids)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, partition int, local_offset bigint, doc_tokens bigint, token_ids array<int>"
    prefer_small_batches(texts.sparkSession)
    return texts.withColumn("text_bytes", octet_length("text")).mapInArrow(
        encode_partition, schema
    )


def _partition_offsets(encoded: DataFrame) -> DataFrame:
    """Compute each partition's global token offset. Only one small row per partition is collected to the driver."""
    totals = (
        encoded.groupBy("partition")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .toArrow()
        .sort_by("partition")
    )
    offsets = {
        "partition": totals["partition"],
        "partition_start": lengths_to_offsets(totals["tokens"].to_numpy())[:-1],
    }
    return encoded.sparkSession.createDataFrame(pa.table(offsets))
