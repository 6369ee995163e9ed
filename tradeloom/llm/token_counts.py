"""Linear-time WordPiece token counting, based on Song et al., "Fast WordPiece Tokenization" (2021).

Greedy longest-match tokenisation backtracks whenever a longer piece fails to match. Here each node of the vocabulary
trie stores a failure link (the node where matching resumes) and a failure pop count (the number of pieces emitted
on the way). A word's tokens are thus counted in one pass over its characters, without materializing them.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from tradeloom.llm.batches import (
    WordCache,
    DictionaryEncodedWords,
    matrix_to_binary_array,
    flatten_bytes,
    map_texts,
    cache_per_worker,
)

CONTINUATION_PREFIX = "##"

_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[{_PUNCTUATION}]|[^{_PUNCTUATION}\p{{White_Space}}]+")
_WORD_START = "\u2581"
_FIRST_ROOT, _LATER_ROOT, _DEAD_END = 0, 1, -1


def count_tokens(
    docs: DataFrame, vocabulary: Iterable[str], text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, using a ``vocabulary`` with ``##`` continuation pieces.

    Words are split on whitespace, and each punctuation mark is a word. A word that can't be tokenised counts as one
    unknown token. Null and empty texts count 0, and there is no length limit on texts or words. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Existing columns with these names
    are overwritten.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, WordPieceCounter, sorted(vocabulary)
    )
    return_type = f"struct<{', '.join(f'{name}: bigint' for name in _COUNT_COLUMNS)}>"
    counts = map_texts(
        lambda texts: get_counter().count_texts(texts), return_type, text_col
    )
    return docs.withColumns({name: counts[name] for name in _COUNT_COLUMNS})


def read_vocabulary(path: str) -> list[str]:
    """The word pieces in a ``vocab.txt``, a WordPiece ``tokenizer.json`` or a SentencePiece ``.model``.

    A SentencePiece piece starts a word if it carries the word-start mark and continues one if it doesn't. Its
    single characters may do both.
    """
    if str(path).endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (model.is_byte, model.is_control, model.is_unknown)
        pieces = [
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        word_pieces = {
            piece[1:] if piece.startswith(_WORD_START) else CONTINUATION_PREFIX + piece
            for piece in pieces
        }
        word_pieces.update(piece for piece in pieces if len(piece) == 1)
        return sorted(
            piece for piece in word_pieces if piece and _WORD_START not in piece
        )
    text = Path(path).read_text(encoding="utf-8")
    if not str(path).endswith(".json"):
        return text.split()
    model = json.loads(text)["model"]
    if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
        raise ValueError(
            f"{path} doesn't mark later pieces with {CONTINUATION_PREFIX}."
        )
    return list(model["vocab"])


class WordPieceCounter:
    """Token counter backed by a trie with separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure = [_DEAD_END] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_FIRST_ROOT, _LATER_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _LATER_ROOT, 1
                else:
                    self._failure[node], num_popped = self._advance(
                        self._failure[parent], character
                    )
                    self._popped[node] = self._popped[parent] + num_popped
                queue.append(node)
        self._chunk_counts = WordCache(self._count_chunks)

    def _insert(self, piece: str) -> int:
        node = _LATER_ROOT if piece.startswith(CONTINUATION_PREFIX) else _FIRST_ROOT
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _advance(self, node: int, character: str) -> tuple[int, int]:
        """Consume a character and return the next node and the number of pieces popped along failure links."""
        num_popped = 0
        while node != _DEAD_END:
            if character in self._children[node]:
                return self._children[node][character], num_popped
            num_popped += self._popped[node]
            node = self._failure[node]
        return _DEAD_END, num_popped

    def count_word(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if it can't be tokenised."""
        node, num_pieces = _FIRST_ROOT, 0
        for character in word:
            node, num_popped = self._advance(node, character)
            num_pieces += num_popped
        while node not in (_LATER_ROOT, _DEAD_END):
            num_pieces += self._popped[node]
            node = self._failure[node]
        return num_pieces if node == _LATER_ROOT else 0

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Count the words, tokens and unknown words in each text."""
        chunks = DictionaryEncodedWords.split(texts)
        counts = (
            flatten_bytes(self._chunk_counts(chunks.distinct))[0]
            .view(np.int32)
            .reshape(-1, len(_COUNT_COLUMNS))
        )
        return pa.StructArray.from_arrays(
            [chunks.totals(column) for column in counts.T], _COUNT_COLUMNS
        )

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        counts = []
        for chunk in chunks.to_numpy(zero_copy_only=False):
            piece_counts = list(map(self.count_word, _WORD.findall(chunk)))
            num_unknown = piece_counts.count(0)
            counts += len(piece_counts), sum(piece_counts) + num_unknown, num_unknown
        return matrix_to_binary_array(
            np.array(counts, np.int32).reshape(-1, len(_COUNT_COLUMNS))
        )
