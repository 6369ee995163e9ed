"""Tests for quartile-based fingerprints against a byte-by-byte reference implementation."""

from __future__ import annotations

import math
import random
import zlib

from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    random_words,
    replace_random_words,
)
from tradeloom.llm import fingerprints
from tradeloom.llm.fingerprints import fingerprint_similarity, with_fingerprints


def brute_force(text: str | None) -> str:
    data = (text or "").encode()
    table = fingerprints._PEARSON_TABLE
    counts = [0] * 256
    padded = bytes(7) + data
    for end in range(7, len(padded)):
        for salt, (near_offset, far_offset) in enumerate(fingerprints._TRIPLETS):
            counts[
                table[
                    table[table[padded[end] ^ 41 * salt] ^ padded[end - near_offset]]
                    ^ padded[end - far_offset]
                ]
            ] += 1
    q1, q2, q3 = sorted(counts)[63:255:64]
    header = [zlib.crc32(data) % 256, int(4 * math.log2(len(data) + 1))]
    header += [16 * quartile // max(q3, 1) for quartile in (q1, q2)]
    body = "".join(str((count > q1) + (count > q2) + (count > q3)) for count in counts)
    return f"{bytes(header).hex()}{int(body, 4):0128x}"


def test_edge_case_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(random.Random(0), 30_000))]
    digests = collect_column(
        with_fingerprints(
            make_documents_df(spark, texts).withColumn("fingerprint", lit(1))
        ),
        "fingerprint",
    )
    assert digests == list(map(brute_force, texts))
    assert digests[0] == digests[1] == "0" * 136
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(1)
    words = random_words(rng, 400)
    digests_df = with_fingerprints(
        make_documents_df(
            spark,
            [
                replace_random_words(rng, words, num_edits)
                for num_edits in (0, 2, 30, 200, 5000)
            ],
        )
    )
    similarities = collect_column(
        digests_df.withColumn(
            "near",
            fingerprint_similarity("fingerprint", lit(brute_force(" ".join(words)))),
        ),
        "near",
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert (
        similarities[0] == 1 and similarities[1] > 0.9 and 0 <= similarities[-1] < 0.5
    )


def test_distance_is_bounded_and_null_for_invalid_fingerprints(spark):
    pairs = [
        (0, "00" * 68, "ff" * 68),
        (1, None, "00" * 68),
        (2, "00" * 68, "abcd"),
        (3, "not hex", ""),
    ]
    pairs_df = spark.createDataFrame(pairs, "doc_id int, a string, b string")
    distances = collect_column(
        pairs_df.withColumn("apart", fingerprints.fingerprint_distance("a", "b")),
        "apart",
    )
    assert distances == [fingerprints.MAX_DISTANCE, None, None, None]
