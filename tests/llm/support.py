"""Synthetic test data and reference implementations shared by the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É ß İ ΣΑΣ 漢字 🚚 é    \x00 \x1c",
    "it's  two\n\nlines \r\n",
    "same",
    "same",
]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.toArrow().sort_by("doc_id")[column].to_pylist()


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def replace_random_words(rng: random.Random, words: list[str], num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions and return the space-joined text."""
    edited = list(words)
    for word in random_words(rng, num_edits):
        edited[rng.randrange(len(edited))] = word
    return " ".join(edited)


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the lowest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
