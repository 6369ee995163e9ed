"""Tests that WordPiece token counts match the tokenizers library's greedy tokenization."""

from __future__ import annotations

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tradeloom.llm import token_counts
from tradeloom.llm.corpus import resolve_tokenizer_path
from tradeloom.llm.queries import PIECE_VOCABULARY

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=4)
)


def make_wordpiece_tokenizer(vocabulary) -> Tokenizer:
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(
        models.WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


@given(
    st.sets(PIECES, max_size=40),
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=20),
)
def test_counts_match_reference_for_any_vocabulary(vocabulary, words):
    counter = token_counts.WordPieceCounter(vocabulary)
    tokenizer = make_wordpiece_tokenizer(vocabulary)
    for word in words:
        ids = tokenizer.encode(word).ids
        assert counter.count_word(word) == (0 if ids == [0] else len(ids))


def test_counts_match_reference_for_sample_and_edge_case_documents(spark, data_root):
    vocabulary = token_counts.read_vocabulary(resolve_tokenizer_path(PIECE_VOCABULARY))
    texts = [
        *EDGE_CASE_TEXTS,
        *pq.read_table(data_root / "sf0.001/documents.parquet")["text"].to_pylist(),
    ]
    counts_df = token_counts.count_tokens(
        make_documents_df(spark, texts).withColumn("n_tokens", lit("taken")), vocabulary
    )
    encodings = make_wordpiece_tokenizer(vocabulary).encode_batch(
        [text or "" for text in texts]
    )
    expected = [
        (len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0))
        for encoding in encodings
    ]
    assert [
        (row.n_words, row.n_tokens, row.n_unknown)
        for row in sorted(counts_df.collect())
    ] == expected


def test_handles_very_long_word_and_empty_input(spark):
    vocabulary = ["a", "##a", "##aa", "##aaaab"]
    assert (
        token_counts.count_tokens(make_documents_df(spark, ["a" * 200_001]), vocabulary)
        .first()
        .n_tokens
        == 100_001
    )
    assert (
        token_counts.count_tokens(make_documents_df(spark, []), vocabulary).collect()
        == []
    )


def test_reads_vocabulary_from_text_and_json_files(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n")
    make_wordpiece_tokenizer(["un", "##able"]).save(str(tmp_path / "tokenizer.json"))
    assert token_counts.read_vocabulary(tmp_path / "vocab.txt") == ["un", "##able"]
    assert token_counts.read_vocabulary(tmp_path / "tokenizer.json") == [
        "[UNK]",
        "un",
        "##able",
    ]
