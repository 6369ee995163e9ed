"""The command line: apply one corpus operator to an input folder and write its result as Parquet."""

from __future__ import annotations

import argparse

from tradeloom.llm import queries
from tradeloom.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.toxicity_scores,
        queries.deduplicated_lines,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.bpe_round_trip,
        queries.word_piece_counts,
        queries.packed_pieces,
    )
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="tradeloom.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--input", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    options = parser.parse_args()
    QUERIES[options.name](build_session(), options.input).write.parquet(options.output)
