"""Toxicity scoring with a weighted lexicon.

A text's evidence is its length-normalized match weight, which a logistic function maps to a score. ``fit`` learns
the terms, their weights and the logistic coefficients from labelled documents in any language.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count_distinct,
    count_if,
    exp,
    explode,
    get,
    inline,
    left,
    lit,
    log,
    log1p,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tradeloom.llm.batches import map_texts, cache_per_worker
from tradeloom.llm.lexicon import STEM_WILDCARD, LexiconMatcher
from tradeloom.llm.workspace import workspace
from tradeloom.scratch import stage_as_parquet

# Default lexicon: common English insults, and harmless phrases that contain one.
INSULTS = (
    "asshole bastard bitch cretin dickhead dimwit dumbass fuck* halfwit idiot idiots imbecile jackass loser losers "
    "lowlife moron morons scum scumbag shithead stupid trash"
).split()
HARMLESS_PHRASES = (
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
)

# Smoothing term for length normalization, which bounds the weight of a single match in a very short text.
_BASE_WORDS = 100
_STEM_LENGTHS = range(3, 9)
_MIN_WORDS_PER_STEM = 3
# A term must be this many times as frequent in toxic texts as in clean ones.
_MIN_RATE_RATIO = 10
_CURVE_REGULARIZATION = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Term ``weights``, exception phrases and logistic coefficients. See ``LexiconMatcher`` for the term syntax."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.0)
    )
    exceptions: tuple[str, ...] = HARMLESS_PHRASES
    intercept: float = -4.0
    slope: float = 9.0


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 and ``n_matches``, both computed over the full text.

    Null and empty texts get the model's lowest score, and there is no length limit. Rows are processed independently,
    so duplicates are preserved and empty input gives empty output. Existing columns with these names are overwritten.
    """
    match_stats = _match_terms(docs.sparkSession, model, text_col)
    logit = model.intercept + model.slope * _compute_evidence(match_stats)
    return docs.withColumns(
        {"score": 1 / (1 + exp(-logit)), "n_matches": match_stats["matches"]}
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, without adding columns."""
    logit = model.intercept + model.slope * _compute_evidence(
        _match_terms(docs.sparkSession, model, text_col)
    )
    return docs.where(logit < math.log(threshold / (1 - threshold)))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel | None = None,
    max_training_rows: int = 20_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and a sample of at most ``max_training_rows`` of their ``labels``.

    Extends ``base_model`` with up to ``max_terms`` words and prefixes that are far more frequent in toxic texts, and
    down-weights its existing terms according to their use in clean texts. ``labels`` has ``doc_id`` and ``toxic``;
    null labels are ignored, and a document is toxic if any of its labels is. Identical texts are deduplicated.
    Returns ``base_model`` if either class has no words.
    """
    spark = docs.sparkSession
    base_model = base_model or ToxicityModel()
    with workspace(spark):
        examples = stage_as_parquet(
            _sample_training_examples(docs, labels, max_training_rows)
        )
        word_counts = stage_as_parquet(_word_counts(examples))
        toxic_total, clean_total = word_counts.agg(
            F.sum("toxic"), F.sum("clean")
        ).first()
        if not toxic_total or not clean_total:
            return base_model
        learned_weights = _term_weights(
            word_counts,
            toxic_total / (toxic_total + clean_total),
            base_model,
            max_terms,
        )
        model = replace(base_model, weights={**base_model.weights, **learned_weights})
        training = examples.select(
            _compute_evidence(_match_terms(spark, model, "text")).alias("evidence"),
            "toxic",
        ).toArrow()
    return _fit_logistic_curve(
        model, training["evidence"].to_numpy(), training["toxic"].to_numpy()
    )


def _match_terms(spark: SparkSession, model: ToxicityModel, text_col: str) -> Column:
    get_matcher = cache_per_worker(
        spark, LexiconMatcher, dict(model.weights), model.exceptions
    )
    return_type = "struct<words: bigint, matches: bigint, weight: double>"
    return map_texts(
        lambda texts: get_matcher().match_texts(texts), return_type, text_col
    )


def _compute_evidence(match_stats: Column) -> Column:
    return log1p(match_stats["weight"] / (1 + match_stats["words"] / _BASE_WORDS))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled documents and return their normalized ``text`` and ``toxic`` label."""
    labels_by_doc = labels.where(col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(
        F.max(col("toxic").cast("boolean").cast("int")).alias("toxic")
    )
    doc_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled = docs.select("doc_id", "text").join(broadcast(doc_labels), "doc_id")
    deduplicated = labelled.groupBy("text").agg(
        F.max("toxic").alias("toxic"), xxhash64("text").alias("text_hash")
    )
    get_normalizer = cache_per_worker(docs.sparkSession, LexiconMatcher, {}, ())
    return deduplicated.withColumn(
        "text",
        map_texts(lambda texts: get_normalizer().fold_texts(texts), "string", "text"),
    )


def _word_counts(examples: DataFrame) -> DataFrame:
    """Compute the document frequency of each ``word`` in ``toxic`` and ``clean`` texts.

    Near-duplicates of one toxic text would make all its rare words look toxic, so toxic counts are discounted by how
    often the word appears with the same neighbouring words.
    """
    texts = examples.select("toxic", "text_hash", split("text", " ").alias("words"))
    doc_words = texts.select(
        "toxic", explode(array_distinct("words")).alias("word")
    ).where(col("word") != "")
    counts = doc_words.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean")
    )

    def with_context_hash(word: Column, position: Column) -> Column:
        neighbours = (get("words", position + offset) for offset in (-1, 1))
        return struct(word.alias("word"), xxhash64(*neighbours).alias("context"))

    contexts = texts.where(col("toxic") == 1).select(
        "text_hash", inline(transform("words", with_context_hash))
    )
    diversity = (
        contexts.distinct()
        .groupBy("word")
        .agg((count_distinct("context") / F.count("*")).alias("variety"))
    )
    discounted = col("toxic") * zeroifnull("variety") ** 2
    return counts.join(diversity, "word", "left").select(
        "word", F.round(discounted).cast("long").alias("toxic"), "clean"
    )


def _term_weights(
    word_counts: DataFrame,
    toxic_prior: float,
    base_model: ToxicityModel,
    max_terms: int,
) -> dict[str, float]:
    """Return the smoothed toxic fraction of each discriminative term and each observed ``base_model`` term."""
    stems = (
        when(
            F.length("word") >= length,
            concat(left("word", lit(length)), lit(STEM_WILDCARD)),
        )
        for length in _STEM_LENGTHS
    )
    toxic, clean = col("toxic"), col("clean")
    term_counts = (
        word_counts.select(
            explode(array("word", *stems)).alias("term"), "toxic", "clean"
        )
        .where(col("term").isNotNull())
        .groupBy("term")
        .agg(
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            count_if(toxic > 0).alias("words"),
        )
    )

    def llr_component(count: Column, class_prior: float) -> Column:
        return zeroifnull(count * log(count / ((toxic + clean) * class_prior)))

    # Correct for multiple testing: the highest log-likelihood ratio (LLR) reached by chance grows with the vocabulary.
    min_llr = math.log(word_counts.count())
    is_discriminative = (
        (toxic / toxic_prior >= _MIN_RATE_RATIO * (clean + 0.5) / (1 - toxic_prior))
        & (
            llr_component(toxic, toxic_prior) + llr_component(clean, 1 - toxic_prior)
            >= min_llr
        )
        & (~col("term").endswith(STEM_WILDCARD) | (col("words") >= _MIN_WORDS_PER_STEM))
    )
    is_base_term = col("term").isin(list(base_model.weights))
    selected_terms = term_counts.where(is_discriminative | is_base_term).orderBy(
        is_base_term.desc(), toxic.desc(), "term"
    )
    return {
        row.term: (row.toxic + 2 * base_model.weights.get(row.term, 0))
        / (row.toxic + row.clean + 2)
        for row in selected_terms.limit(max_terms + len(base_model.weights)).collect()
    }


def _fit_logistic_curve(
    model: ToxicityModel, evidence: np.ndarray, labels: np.ndarray
) -> ToxicityModel:
    """Fit a logistic regression with damped Newton steps, weakly regularized towards ``model`` in case labels are few."""
    order = np.lexsort((labels, evidence))
    features = np.column_stack([np.ones(len(evidence)), evidence[order]])
    labels = labels[order]
    coefficients = prior = np.array([model.intercept, model.slope])
    for _ in range(100):
        scores = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (scores - labels) + _CURVE_REGULARIZATION * (
            coefficients - prior
        )
        hessian = (
            features.T * scores * (1 - scores)
        ) @ features + _CURVE_REGULARIZATION * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(np.abs(step).max(), 1)
    return replace(
        model, intercept=float(coefficients[0]), slope=max(float(coefficients[1]), 0.0)
    )
