"""Tests for lexicon matching and model fitting. The insults and their obfuscated spellings are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    random_words,
)
from tradeloom.llm import queries, toxicity
from tradeloom.llm.corpus import read_table
from tradeloom.llm.lexicon import LexiconMatcher
from tradeloom.llm.toxicity import ToxicityModel

LABELS_SCHEMA = "doc_id bigint, toxic int"
WEIGHTS = {
    "idiot": 1.0,
    "loser": 2.0,
    "ass": 4.0,
    "trash": 8.0,
    "grob*": 16.0,
    "grobnik": 32.0,
    "get lost": 64.0,
}


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("Idiot, idiot!!! IDIOT$$$", 3),
        ("1d10t id!ot", 2),
        ("іdіоt ｉｄｉｏｔ id\u200biot ídíót", 4),
        ("l0$3r 1oser a$$ 4ss", 12),
        ("idiotic class 455 $455 ungrob", 0),
        ("the trash can", 0),
        ("tr4sh-can trash, trash cannot", 16),
        ("grobs grobnik", 48),
        ("get\n lost", 64),
        ("", 0),
    ],
)
def test_matcher_sums_weights_of_matched_terms(text, weight):
    assert (
        LexiconMatcher(WEIGHTS, ["trash can"])
        .match_texts(pa.array([text]))[0]["weight"]
        .as_py()
        == weight
    )


def test_scores_reflect_term_density_across_full_document(spark):
    filler = "plain words " * 50_000
    texts = [
        *EDGE_CASE_TEXTS,
        f"idiot {filler}",
        f"{filler} {'idiot ' * 3000}",
        "you idiot",
    ]
    docs_df = make_documents_df(spark, texts).withColumn("score", lit("taken"))
    *clean_scores, sparse_score, toxic_suffix_score, short_score = collect_column(
        toxicity.score_toxicity(docs_df, ToxicityModel()), "score"
    )
    assert (
        len(set(clean_scores)) == 1
        and 0 < clean_scores[0] < sparse_score < 0.1
        and 0.7 < min(toxic_suffix_score, short_score)
        and toxic_suffix_score < 1
    )
    filtered_df = toxicity.drop_toxic(docs_df, ToxicityModel())
    assert (
        filtered_df.columns == docs_df.columns
        and collect_column(filtered_df, "text") == texts[:-2]
    )
    assert (
        toxicity.score_toxicity(make_documents_df(spark, []), ToxicityModel()).collect()
        == []
    )


def test_fit_learns_stems_and_downweights_benign_terms(spark):
    rng = random.Random(0)
    vocabulary = [*random_words(rng, 100), "trash"]

    def make_text(num_insults: int) -> str:
        return " ".join(
            rng.choices(vocabulary, k=60)
            + [f"zorg{suffix}" for suffix in random_words(rng, num_insults)]
        )

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    docs_df = make_documents_df(
        spark, [*(make_text(3 * is_toxic) for _, is_toxic in labels), None]
    )
    model = toxicity.fit(
        docs_df,
        spark.createDataFrame(
            [*labels, (0, 0), (1, None), (200, 0), (None, 1)], LABELS_SCHEMA
        ),
    )
    assert model.weights["trash"] < 0.3 < 0.9 < model.weights["zorg*"]
    clean_score, toxic_score = collect_column(
        toxicity.score_toxicity(
            make_documents_df(spark, [make_text(0), make_text(3)]), model
        ),
        "score",
    )
    assert clean_score < 0.1 and toxic_score > 0.9


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1)]])
def test_fit_returns_default_model_with_insufficient_labels(spark, labels):
    assert (
        toxicity.fit(
            make_documents_df(spark, ["a", "b"]),
            spark.createDataFrame(labels, LABELS_SCHEMA),
        )
        == ToxicityModel()
    )


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= 0.9 * actual_positives
    )
