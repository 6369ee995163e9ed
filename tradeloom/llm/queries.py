"""Queries ``(spark, data_dir) -> DataFrame`` that run the corpus operators on full tables with production settings."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, crc32, length, sha2, size

from tradeloom.llm import (
    bpe,
    embedding_dedup,
    html_text,
    minhash,
    packing,
    token_counts,
    toxicity,
)
from tradeloom.llm.corpus import read_documents, read_table, resolve_tokenizer_path
from tradeloom.operators.joins import repartition_small_input

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.85."""
    return minhash.near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A third of the labels are held out to measure generalisation."""
    docs = read_documents(spark, data_dir)
    scored = toxicity.score_toxicity(
        docs, toxicity.fit(docs, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "n_matches"
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").where(~_is_held_out())


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and its number of neighbours with a cosine similarity of at least 0.9."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), tokenizer_path), tokenizer_path
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = html_text.extract_main_text(
        repartition_small_input(read_table(spark, data_dir, "pages"), "page_id")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, subword tokens and unknown words in each document."""
    vocabulary = token_counts.read_vocabulary(resolve_tokenizer_path(PIECE_VOCABULARY))
    counts = token_counts.count_tokens(read_documents(spark, data_dir), vocabulary)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    pieces = packing.pack(
        read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    checksum = _ids_crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _ids_crc32(token_ids_col: str) -> Column:
    """Compute the CRC-32 of token ids serialised as little-endian unsigned 32-bit integers."""

    @arrow_udf("bigint")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(id_lists.offsets.to_numpy())
            ],
            pa.int64(),
        )

    return compute_checksums(token_ids_col)
