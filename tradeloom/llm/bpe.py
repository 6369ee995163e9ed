"""Byte-pair encoding (BPE) and decoding of DataFrame columns.

Tokenizers are loaded from ``tokenizer.json`` files. The configured normaliser and pre-tokeniser split text into
words, and ``last_tokens`` encodes each word by dynamic programming over its prefixes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from tokenizers import Tokenizer

from tradeloom.llm.batches import (
    WordCache,
    DictionaryEncodedWords,
    flatten_bytes,
    iter_slices,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
)
from tradeloom.llm.last_tokens import WordEncoder

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_SPLIT_BEFORE_MASK = bytes(byte in b" \n.,#$%&*@" for byte in range(256))
_SINGLE_WORD_PATTERN = r"^ \p{L}+$"
_WORDS_PER_CALL = 4096
_SPLIT_PROBE_TEXT = "One, it's.\n\nTwo  é, 34 x.y,z ?\t! \n a...\r\nb#$%&*\nc.\nend. "


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids, matching the tokenizers library with ``add_special_tokens=False``.

    Null and empty texts produce an empty array, and long texts are never truncated. Each input row produces one
    output row, including duplicates. An existing ``output_col`` is overwritten.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, TextEncoder, read_tokenizer_definition(tokenizer_path)
    )
    return docs.withColumn(
        output_col,
        map_texts(lambda texts: get_encoder().encode(texts), "array<int>", text_col),
    )


def decode(
    docs: DataFrame,
    tokenizer_path: str,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column of decoded text, matching the tokenizers library with ``skip_special_tokens=False``.

    Null arrays are treated as empty, and null or unknown ids are skipped. An existing ``output_col`` is overwritten.
    """
    get_decoder = cache_per_worker(
        docs.sparkSession, TextDecoder, read_tokenizer_definition(tokenizer_path)
    )

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                get_decoder().decode,
                iter_slices(
                    batch, 8 * batch.value_lengths().to_numpy().astype(np.int64)
                ),
            )

    return docs.withColumn(
        output_col, decode_batches(coalesce(ids_col, array().cast("array<int>")))
    )


def read_tokenizer_definition(tokenizer_path: str) -> str:
    """The text of a ``tokenizer.json``. Raises ``ValueError`` if it uses a feature that would give other ids here."""
    definition_json = Path(tokenizer_path).read_text(encoding="utf-8")
    definition = json.loads(definition_json)
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in added_tokens)
    ]
    unsupported += {model["type"], (definition["decoder"] or model)["type"]} - {
        "BPE",
        "ByteLevel",
    }
    if unsupported:
        raise ValueError(
            f"{tokenizer_path} uses {', '.join(unsupported)}, which this encoder doesn't support."
        )
    return definition_json


class TextEncoder:
    """Encodes arrays of texts by splitting them into short chunks and caching the token ids of frequent chunks."""

    def __init__(self, definition_json: str) -> None:
        definition = json.loads(definition_json)
        model = definition["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._words = WordEncoder(model["vocab"], merges)
        self._inner_symbols = _build_symbol_table(model["vocab"], "")
        self._final_symbols = _build_symbol_table(
            model["vocab"], model.get("end_of_word_suffix") or ""
        )
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokenizer = Tokenizer.from_str(
            json.dumps({**definition, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._may_cut = self._cuts_change_nothing()
        self._chunk_ids = WordCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        chunks = (
            _split_after_words(texts)
            if self._may_cut
            else DictionaryEncodedWords.of(texts, np.arange(len(texts) + 1))
        )
        id_bytes, byte_offsets = flatten_bytes(
            self._chunk_ids(chunks.distinct).take(chunks.codes)
        )
        return pa.ListArray.from_arrays(
            (byte_offsets[chunks.offsets] // 4).astype(np.int32),
            id_bytes.view(np.int32),
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids as bytes.

        Most chunks are a space followed by a single word, so those are pre-tokenised in batches.
        """
        is_single_word = (
            pc.match_substring_regex(chunks, _SINGLE_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._may_cut
        )
        texts = chunks.to_numpy(zero_copy_only=False)
        batches = np.array_split(
            texts[is_single_word], len(texts) // _WORDS_PER_CALL + 1
        )
        words = [word for batch in batches for word in self._split("".join(batch))]
        if len(words) != is_single_word.sum():
            words = []
            is_single_word = np.zeros(len(chunks), bool)
        word_offsets = list(range(len(words) + 1))
        added_token_ids = {}
        for chunk in texts[~is_single_word]:
            for part in self._around_added.split(chunk):
                if part in self._added:
                    added_token_ids[len(words)] = self._added[part]
                words += [""] if part in self._added else self._split(part)
            word_offsets.append(len(words))
        ids, offsets = self._encode_words(words, added_token_ids)
        buffers = [
            None,
            pa.py_buffer((4 * offsets[word_offsets]).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        single_words_first = pa.Array.from_buffers(pa.binary(), len(chunks), buffers)
        return single_words_first.take(
            np.argsort(np.argsort(~is_single_word, kind="stable"))
        )

    def _encode_words(
        self, words: list[str], added_token_ids: dict[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each word's offset into them.

        ``added_token_ids`` maps the index of each empty placeholder word to the id of its added token.
        """
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        symbols = self._inner_symbols.take(code_points, mode="clip")
        final_indices = offsets[offsets > 0] - 1
        symbols[final_indices] = self._final_symbols.take(
            code_points[final_indices], mode="clip"
        )
        ids, offsets = self._words.encode(
            symbols[symbols >= 0], lengths_to_offsets(symbols >= 0)[offsets]
        )
        added_indices = np.array(list(added_token_ids), np.int64)
        ids = np.insert(ids, offsets[added_indices], list(added_token_ids.values()))
        return ids, offsets + np.searchsorted(added_indices, np.arange(len(offsets)))

    def _split(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text] if text else []
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _cuts_change_nothing(self) -> bool:
        """Check that ``_split_after_words`` splits only at this tokenizer's word boundaries.

        If it does not, texts are pre-tokenised without chunking.
        """
        chunks = _split_after_words(pa.array([_SPLIT_PROBE_TEXT]))
        words = [
            word
            for chunk in chunks.distinct.take(chunks.codes).to_pylist()
            for word in self._split(chunk)
        ]
        added_token_chunks = _split_after_words(
            pa.array([f"a{token}" for token in self._added], pa.string())
        )
        return words == self._split(_SPLIT_PROBE_TEXT) and len(
            added_token_chunks.codes
        ) == len(self._added)


def _build_symbol_table(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the token id of that character plus ``suffix``, or -1 if there is none.

    The last entry is a sentinel for all higher code points.
    """
    ids = {
        ord(token[0]): token_id
        for token, token_id in vocabulary.items()
        if token and token[1:] == suffix
    }
    return np.array(
        [ids.get(code_point, -1) for code_point in range(max(ids, default=0) + 2)],
        np.int32,
    )


def _split_after_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split before whitespace runs starting with a space or newline, and between a letter and common punctuation."""
    data, offsets = flatten_bytes(texts)
    candidates = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_SPLIT_BEFORE_MASK), bool)
    )
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[candidates + 2]
    prev2 = padded[candidates + 1]
    prev3 = padded[candidates]
    # In UTF-8, all non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    after_space = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    # C3 is the lead byte of Latin-1 accented letters, but also of the multiplication (97) and division (B7) signs.
    after_letter = ((prev1 >= ord("a")) & (prev1 <= ord("z"))) | (
        (prev2 == 0xC3) & (prev1 | 0x20 != 0xB7)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        candidates[np.where(data[candidates] <= ord(" "), ~after_space, after_letter)]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(boundaries.astype(np.int32)),
        pa.py_buffer(data),
    )
    return DictionaryEncodedWords.of(chunks, np.searchsorted(boundaries, offsets))


class TextDecoder:
    """Decodes token ids, concatenating bytes if there is a byte-level decoder and joining with spaces otherwise."""

    def __init__(self, definition_json: str) -> None:
        definition = json.loads(definition_json)
        id_to_token = {
            token_id: token for token, token_id in definition["model"]["vocab"].items()
        }
        id_to_token.update(
            {token["id"]: token["content"] for token in definition["added_tokens"]}
        )
        char_to_byte = _byte_alphabet() if definition["decoder"] else {}
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token_id, token in id_to_token.items()
        }
        self._tokens = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )
        self._known = np.append(
            self._tokens.is_valid().to_numpy(zero_copy_only=False), False
        )
        self._separator = b"" if definition["decoder"] else b" "

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Return the decoded text for each list of token ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        valid_indices = np.flatnonzero(self._known[ids.clip(-1, len(self._tokens))])
        valid_offsets = np.searchsorted(valid_indices, offsets - offsets[0]).astype(
            np.int32
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                valid_offsets, self._tokens.take(ids[valid_indices])
            ),
            self._separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level BPE.

    Printable, non-space Latin-1 bytes represent themselves; the rest are assigned code points from U+0100 onwards.
    """
    printable = {
        chr(byte): byte
        for byte in range(256)
        if chr(byte).isprintable() and chr(byte) != " "
    }
    remapped = [byte for byte in range(256) if chr(byte) not in printable]
    return printable | {chr(0x100 + i): byte for i, byte in enumerate(remapped)}
