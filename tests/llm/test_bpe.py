"""Tests that BPE encoding and decoding match the tokenizers library."""

from __future__ import annotations

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    random_words,
)
from tradeloom.llm import batches, bpe
from tradeloom.llm.corpus import resolve_tokenizer_path
from tradeloom.llm.last_tokens import WordEncoder
from tradeloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER

FRAGMENTS = [
    *"aabe  \n\t.,'s#$é×İΣ1漢🚚́  \u0085\x1c",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def coders(path):
    definition = bpe.read_tokenizer_definition(path)
    return (
        Tokenizer.from_file(path),
        bpe.TextEncoder(definition),
        bpe.TextDecoder(definition),
    )


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=20))
def test_encode_and_decode_match_reference(coders, texts):
    tokenizer, encoder, decoder = coders
    encoded = encoder.encode(pa.array(texts))
    expected = reference_token_ids(tokenizer, texts)
    assert encoded.to_pylist() == expected
    assert decoder.decode(encoded).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("seed", range(20))
def test_overlapping_and_unreachable_merges_match_reference(seed):
    rng = random.Random(seed)
    vocabulary = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(list(vocabulary), k=2)
        if left + right not in vocabulary and len(left + right) < 7:
            vocabulary[left + right] = len(vocabulary)
            merges.append((left, right))
    words = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(200)]
    symbols = np.array([vocabulary[letter] for letter in "".join(words)])
    ids, offsets = WordEncoder(vocabulary, merges).encode(
        symbols, batches.lengths_to_offsets(list(map(len, words)))
    )
    expected = reference_token_ids(Tokenizer(models.BPE(vocabulary, merges)), words)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_full_cache_does_not_affect_encoding(coders, monkeypatch):
    tokenizer, encoder, _ = coders
    monkeypatch.setattr(batches, "_CACHED_WORDS", 50)
    rng = random.Random(0)
    words = random_words(rng, 200)
    for _ in range(10):
        texts = [" ".join(rng.choices(words, k=80))]
        assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            tokenizer, texts
        )


def test_supports_pre_tokenizer_without_regex_splitting():
    definition = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    definition["pre_tokenizer"].update(add_prefix_space=True, use_regex=False)
    tokenizer_json = json.dumps(definition)
    texts = ["One, two.\n\nThree", "", " x"]
    assert bpe.TextEncoder(tokenizer_json).encode(
        pa.array(texts)
    ).to_pylist() == reference_token_ids(Tokenizer.from_str(tokenizer_json), texts)


def test_rejects_unsupported_tokenizer(tmp_path):
    Tokenizer(models.BPE({"a": 0}, [], byte_fallback=True)).save(
        str(tmp_path / "tokenizer.json")
    )
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.read_tokenizer_definition(tmp_path / "tokenizer.json")


def test_encode_and_decode_handle_edge_case_rows(spark, path, coders):
    texts = [*EDGE_CASE_TEXTS, "ab" * 20_000, "A long text. " * 30_000]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"token_ids": lit("taken"), "decoded": lit(1)}
    )
    result_df = bpe.decode(bpe.encode(docs_df, path), path)
    expected = reference_token_ids(coders[0], texts)
    assert result_df.columns == docs_df.columns
    assert collect_column(result_df, "token_ids") == expected
    assert collect_column(result_df, "decoded") == coders[0].decode_batch(
        expected, skip_special_tokens=False
    )
    assert bpe.encode(make_documents_df(spark, []), path).collect() == []


def test_decode_skips_null_and_out_of_range_ids(spark, path, coders):
    token_ids_df = spark.createDataFrame(
        [(0, None), (1, [64, None, 999_999, -5, 172])],
        "doc_id int, token_ids array<int>",
    )
    assert collect_column(bpe.decode(token_ids_df, path), "decoded") == [
        "",
        coders[0].decode([64, 172]),
    ]
