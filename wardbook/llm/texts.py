"""Vectorized text processing inside Spark tasks, on shards that never split a text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardbook.llm.arrays import lengths_to_offsets, pack, run_offsets, unpack
from wardbook.llm.workers import ship_package

SHARD_BYTES = 2 << 20

# The two sets of word separator bytes.
WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts. Text ``i`` has the words ``values[offsets[i]:offsets[i + 1]]``.

    ``starts`` and ``ends`` are each word's byte offsets in the concatenated texts.
    """

    values: pa.LargeBinaryArray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.values)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


@dataclass(frozen=True)
class TextBatch:
    """A batch of UTF-8 texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        data, offsets = unpack(column.fill_null(""), np.uint8)
        return cls(data.tobytes(), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[str]:
        return (
            self.data[start:end].decode(errors="replace")
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> TextBatch:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return TextBatch(self.data.lower(), self.offsets)

    def words(self, separators: bytes) -> WordBatch:
        """Split each text into words, the maximal runs of bytes not in ``separators``."""
        in_word = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_bytes = np.frombuffer(self.data.translate(None, separators), np.uint8)
        return WordBatch(
            pack(word_bytes, lengths_to_offsets(ends - starts)),
            np.searchsorted(starts, self.offsets),
            starts,
            ends,
        )

    def code_points(self, text_index: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets from the start of the given texts."""
        continuations = np.flatnonzero(self.octets & 0xC0 == 0x80)
        start = self.offsets[text_index]
        return (
            position
            - start
            - (
                np.searchsorted(continuations, position)
                - np.searchsorted(continuations, start)
            )
        )


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def lookup_word_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 for out-of-vocabulary words."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def iter_shards(
    column: pa.Array, shard_bytes: int = SHARD_BYTES
) -> Iterator[TextBatch]:
    """Split a column at text boundaries. A shard may exceed ``shard_bytes`` by less than the size of its last text."""
    starts = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
    for start_row, end_row in pairwise(run_offsets(starts // shard_bytes)):
        yield TextBatch.of(column[start_row:end_row])


def text_function(
    spark: SparkSession,
    shard_fn: Callable[[TextBatch], pa.Array],
    return_type: str,
    shard_bytes: int = SHARD_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``shard_fn``, which must return one value per text in a shard."""

    def map_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A reused worker would otherwise retain the Arrow memory freed by its earlier tasks.
        pa.default_memory_pool().release_unused()
        for batch in batches:
            yield from map(shard_fn, iter_shards(batch, shard_bytes))

    ship_package(spark)
    return F.arrow_udf(map_shards, return_type)
