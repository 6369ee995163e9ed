"""Tests that packed sequences contain every document's token IDs exactly once."""

from __future__ import annotations

import zlib
from array import array

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tradeloom.llm import packing, queries
from tradeloom.llm.corpus import resolve_tokenizer_path


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


def reference_token_ids(
    tokenizer_path: str, texts: list[str | None]
) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def test_splits_concatenated_tokens_into_fixed_length_sequences(spark, path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = [
        (0, "a" + " a" * 14),
        *enumerate([*EDGE_CASE_TEXTS, "A long text. " * 5000], 1),
        (None, "no id"),
        (4, "x"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id int, text string")
    docs_df = docs_df.withColumns({"start": lit(1), "partition": lit(2)})
    packed = sorted(
        packing.assemble_sequences(
            packing.pack(docs_df, path, 16), 16, padding_id=-1
        ).collect()
    )

    token_ids = reference_token_ids(path, [text for _, text in rows])
    token_stream = [token for doc_tokens in token_ids for token in doc_tokens]
    assert [row.sequence_id for row in packed] == list(range(len(packed)))
    assert [token for row in packed for token in row.token_ids] == token_stream + [
        -1
    ] * (-len(token_stream) % 16)
    actual_positions = [
        (
            16 * row.sequence_id + segment.offset + index,
            segment.doc_id,
            segment.start + index,
        )
        for row in packed
        for segment in row.boundaries
        for index in range(segment.length)
    ]
    token_sources = [
        (doc_id, start)
        for (doc_id, _), doc_tokens in zip(rows, token_ids)
        for start in range(len(doc_tokens))
    ]
    assert actual_positions == [
        (position, *source) for position, source in enumerate(token_sources)
    ]


def test_packs_sample_documents_contiguously(spark, data_root, path):
    table = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    token_ids = dict(zip(table["doc_id"], reference_token_ids(path, table["text"])))
    position = 0
    for segment in (
        queries.packed_pieces(spark, str(data_root / "sf0.001"))
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert (segment.sequence_id, segment.offset) == divmod(
            position, 1024
        ) and segment.offset + segment.length <= 1024
        assert segment.ids_crc32 == zlib.crc32(
            array(
                "I",
                token_ids[segment.doc_id][
                    segment.start : segment.start + segment.length
                ],
            )
        )
        assert segment.doc_tokens == len(token_ids[segment.doc_id])
        position += segment.length
    assert position == sum(map(len, token_ids.values()))


def test_handles_empty_input(spark, path):
    assert packing.pack(make_documents_df(spark, []), path).collect() == []
