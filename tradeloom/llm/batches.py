"""Helpers for running NumPy and Arrow code in Spark tasks, in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CACHED_WORDS, _CACHED_BYTES = 1 << 19, 24 << 20
_SLICE_BYTES = 2 << 20
_ROW_BYTES = 512

Built = TypeVar("Built")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    function: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``function`` as an Arrow UDF. It takes an array of complete, non-null texts and returns a value for each."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_slices(texts, pc.binary_length(texts).to_numpy()):
                yield function(chunk.cast(pa.string()))

    prefer_small_batches(SparkSession.active())
    return arrow_udf(apply, return_type)(sanitize_text(text))


def prefer_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB to ``_SLICE_BYTES``, unless the session sets it explicitly."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_SLICE_BYTES))


def iter_slices(values: pa.Array, sizes: np.ndarray) -> Iterator[pa.Array]:
    """Yield contiguous slices of a few megabytes, given each value's size in bytes. Values are never split."""
    slice_ids = np.cumsum(sizes.astype(np.int64) + _ROW_BYTES) // (1.5 * _SLICE_BYTES)
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as a single binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


class DictionaryEncodedWords(NamedTuple):
    """Words from a batch of texts, stored as ``codes`` indexing ``distinct`` so Python processes each word only once."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> DictionaryEncodedWords:
        """Dictionary-encode a flat word array in which text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> DictionaryEncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the non-empty tokens."""
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        return cls.of(
            tokens.values.filter(non_empty),
            lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the word values in each text, given one integer per distinct word."""
        return np.diff(lengths_to_offsets(values[self.codes])[self.offsets])


class WordCache:
    """Size-bounded cache of per-word results from a vectorized ``function`` over distinct words."""

    def __init__(self, function: Callable[[pa.Array], pa.Array]) -> None:
        self._function = function
        self._words = pa.array([], pa.string())
        self._values = function(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        values = self._values = pa.concat_arrays(
            [self._values, self._function(uncached_words)]
        )
        while (
            len(self._words) > _CACHED_WORDS
            or self._words.nbytes + self._values.nbytes > _CACHED_BYTES
        ):
            # Evict the newest entries, since frequent words tend to be seen first.
            retain_count = len(self._words) * 3 // 4
            self._words, self._values = (
                self._words[:retain_count],
                self._values[:retain_count],
            )
        return values.take(cache_indices)


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Built], *arguments
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily calls ``build(*arguments)`` once per Python worker.

    The arguments are broadcast, so they must be plain values whose size doesn't depend on the corpus.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(*state["arguments"])
        return state["built"]

    return get_or_build


def map_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch],
    schema,
) -> DataFrame:
    """Apply ``function`` to record batches of complete groups, passing one slice per group.

    ``keys`` must be non-null numeric columns, and the caller must bound the group size. This avoids the
    per-group overhead of ``applyInArrow``, which would exceed the processing time of most small groups.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            key_changed = np.any(
                [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
            )
            group_starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
            if len(group_starts) > 1:
                yield function(
                    batch[: group_starts[-1]],
                    [slice(*bounds) for bounds in pairwise(group_starts)],
                )
            pending_group = batch[group_starts[-1] :]
        if pending_group is not None and len(pending_group):
            yield function(pending_group, [slice(0, len(pending_group))])

    prefer_small_batches(df.sparkSession)
    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(apply, schema)
