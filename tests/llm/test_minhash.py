"""Tests for near-duplicate document detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    connected_components,
    random_words,
    replace_random_words,
)
from tradeloom.llm import minhash, queries, sketching, tiles


def brute_force_near_duplicates(
    texts: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
    edges = [
        (a, b)
        for (a, first), (b, second) in combinations(shingles.items(), 2)
        if (overlap := len(first & second))
        and 100 * overlap >= threshold_pct * (len(first) + len(second) - overlap)
    ]
    labels = connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in sorted(shingles)
    ]


def test_sample_documents_match_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.01/documents.parquet").to_pydict()
    actual_df = queries.near_duplicate_documents(spark, str(data_root / "sf0.01"))
    assert sorted(actual_df.collect()) == brute_force_near_duplicates(
        dict(zip(table["doc_id"], table["text"])), 85
    )


def test_dense_clusters_chains_and_edge_cases_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 8)
    rng = random.Random(1)
    tight_cluster_words, loose_cluster_words, chain_words, long_doc_words = (
        random_words(rng, count) for count in (200, 120, 300, 60_000)
    )
    texts = [*EDGE_CASE_TEXTS, "X", "a B  c", "A b\nc", "a b", "É", "é"]
    texts += [
        replace_random_words(rng, tight_cluster_words, rng.randint(0, 2))
        for _ in range(80)
    ]
    texts += [
        replace_random_words(rng, loose_cluster_words, rng.randint(1, 4))
        for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        " ".join(long_doc_words),
        replace_random_words(rng, long_doc_words, 500),
        " ".join(long_doc_words[:40_000]),
    ]
    rng.shuffle(texts)
    docs_df = make_documents_df(spark, texts).withColumns(
        {name: lit(1) for name in ("id", "content", "bucket", "kept")}
    )
    assert sorted(
        minhash.near_duplicates(docs_df).collect()
    ) == brute_force_near_duplicates(dict(enumerate(texts)), 80)


def test_similarity_threshold_is_inclusive(spark):
    first = random_words(random.Random(2), 104)
    second = random_words(random.Random(3), 104)
    docs_df = make_documents_df(
        spark, map(" ".join, [first, first[:89], second, second[:88]])
    )
    assert [
        row.component_id
        for row in sorted(minhash.near_duplicates(docs_df, 0.85).collect())
    ] == [0, 0, 2, 3]


def test_drop_near_duplicates_preserves_columns_and_deduplicates_identical_rows(spark):
    rows = [
        (1, "a b c", "x"),
        (1, "a b c", "x"),
        (2, "A b c", "y"),
        (3, None, None),
        (4, "", "z"),
    ]
    rows.append((None, "a b c", "n"))
    deduplicated_df = minhash.drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id int, text string, kept string")
    )
    assert sorted(deduplicated_df.collect(), key=str) == [rows[0], *rows[3:]]


def test_handles_empty_input(spark):
    assert minhash.near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("union", [5, 40, 2000])
def test_sketches_estimate_jaccard_similarity(union):
    random_sets = np.random.default_rng(0).integers(
        2**64, size=(300, union), dtype=np.uint64
    )
    estimates = (
        sketching.compute_sketches(list(random_sets))
        == sketching.compute_sketches(list(random_sets[:, union // 5 :]))
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.006)
    assert estimates.std() <= 1.1 * (0.8 * 0.2 / sketching.NUM_BINS) ** 0.5


def test_sketches_are_independent_of_batching():
    hash_sets = [
        np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
        for size in (1, 0, 30, 90_000)
    ]
    assert (
        sketching.compute_sketches(hash_sets)
        == np.vstack([sketching.compute_sketches([hashes]) for hashes in hash_sets])
    ).all()
