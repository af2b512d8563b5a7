"""Encoding and decoding with a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

Texts are streamed: they are normalized and split into words one chunk at a time, each word runs through
the merge transducer, and ids are converted back to text with an incremental UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardbook.llm.arrays import lengths_to_offsets, build_struct_array, unpack
from wardbook.llm.texts import TextBatch, text_function
from wardbook.llm.transducer import MergeTransducer
from wardbook.llm.workers import ship_package
from wardbook.sources.files import Location

# Built-in word pattern of the byte-level pre-tokenizer, applied when use_regex is enabled.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Splitting between a printable ASCII character and whitespace doesn't affect pre-tokenization.
_SAFE_SPLIT_PATTERN = re.compile(r"[!-~](?=[ \n])")
_NON_LATIN_1_PATTERN = re.compile(r"[^\x00-\xff]")
_STRETCH = 1 << 16
_CACHED_WORDS, _LONGEST_CACHED_WORD = 1 << 18, 64
_SHARD_BYTES = 512 << 10


class Vocabulary:
    """A byte-level BPE tokenizer. Other models are rejected. Truncation, padding and post-processing are ignored."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        _require_supported(
            model.get("type", "BPE") == "BPE"
            and not any(map(model.get, unsupported_options)),
            "model",
        )
        added_tokens = config.get("added_tokens", [])
        _require_supported(
            not any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            ),
            "added token",
        )
        _require_supported(
            not (
                config["normalizer"]
                and any(token["normalized"] for token in added_tokens)
            ),
            "added token",
        )

        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = _byte_alphabet()
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.transducer = MergeTransducer(
            [(ids[left], ids[right], ids[left + right]) for left, right in merge_pairs]
        )
        self._inner_symbols = [ids[char] for char in alphabet]
        self._final_symbols = [ids[char + suffix] for char in alphabet]
        self._added = {token["content"]: token["id"] for token in added_tokens}
        self._added_pattern = re.compile(
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        self._normalizers = list(
            map(_build_normalizer, _flatten_steps(config["normalizer"], "normalizers"))
        )
        self._words = regex.compile(
            _get_pretokenizer_pattern(
                _flatten_steps(config["pre_tokenizer"], "pretokenizers")
            )
        )
        components = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
        self._unicode_tables = Tokenizer.from_str(
            json.dumps({**components, "model": {"vocab": {}, "merges": []}})
        )
        self._separator, self._spellings = _spellings(
            ids | self._added, config["decoder"], alphabet
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a tokenizer JSON file from any file system that Spark can access."""
        return cls(json.loads(Location(spark, path).read_text()))

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_recent_words"
        }

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """Yield a text's token ids in chunks. Added tokens, including special tokens, are matched first."""
        position = 0
        for match in self._added_pattern.finditer(text):
            yield from self._encode_between(text, position, match.start())
            yield np.array([self._added[match[0]]], np.int32)
            position = match.end()
        yield from self._encode_between(text, position, len(text))

    def decode(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode chunks of token ids using the configured decoder. Unknown ids are skipped.

        Characters whose bytes span tokens or chunks are buffered until complete, and invalid bytes
        become U+FFFD. If no decoder is configured, the raw token strings are joined with spaces.
        """
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        prefix_length = len(self._separator)
        for chunk in chunks:
            ids = np.asarray(chunk, np.int64)
            chunk_bytes, _ = unpack(
                self._spellings.take(ids[(ids >= 0) & (ids < len(self._spellings))]),
                np.uint8,
            )
            if len(chunk_bytes):
                yield utf8_decoder.decode(chunk_bytes[prefix_length:].tobytes())
                prefix_length = 0
        yield utf8_decoder.decode(b"", final=True)

    def _encode_between(self, text: str, start: int, end: int) -> Iterator[np.ndarray]:
        while start < end:
            boundary = _SAFE_SPLIT_PATTERN.search(text, start + _STRETCH, end)
            chunk = text[start : boundary.end() if boundary else end]
            start += len(chunk)
            words = self._split(chunk)
            cacheable = max(map(len, words), default=0) <= _LONGEST_CACHED_WORD
            yield np.frombuffer(
                b"".join(
                    map(self._recent_words if cacheable else self._any_word, words)
                ),
                np.int32,
            )

    def _split(self, chunk: str) -> list[str]:
        """Normalize a chunk and split it into words.

        Python and the ``tokenizers`` library use different Unicode versions. If any character is newer
        than Unicode 3.2, fall back to the library for character classification and normalization.
        """
        if "Cn" in map(
            unicodedata.ucd_3_2_0.category, set(_NON_LATIN_1_PATTERN.findall(chunk))
        ):
            normalizer = self._unicode_tables.normalizer
            pre_tokenizer = self._unicode_tables.pre_tokenizer
            chunk = normalizer.normalize_str(chunk) if normalizer else chunk
            return [
                chunk[start:end]
                for _, (start, end) in pre_tokenizer.pre_tokenize_str(chunk)
            ]
        for normalize in self._normalizers:
            chunk = normalize(chunk)
        return self._words.findall(chunk)

    def _any_word(self, word: str) -> bytes:
        return (
            self._recent_words
            if len(word) <= _LONGEST_CACHED_WORD
            else self._encode_word
        )(word)

    @cached_property
    def _recent_words(self) -> Callable[[str], bytes]:
        return lru_cache(_CACHED_WORDS)(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        word_bytes = word.encode()
        symbols = chain(
            map(self._inner_symbols.__getitem__, word_bytes[:-1]),
            (self._final_symbols[word_bytes[-1]],),
        )
        return array("i", self.transducer.tokens(symbols)).tobytes()


def tokenize(
    documents: DataFrame, vocabulary: Vocabulary, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, the token ``ids`` and optionally the ``decoded`` text.

    No special tokens are added. Null text yields no ids and decodes to an empty string. Duplicate rows are preserved.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: TextBatch) -> pa.StructArray:
        encoded = [list(broadcast_vocab.value.encode(text)) for text in texts]
        token_counts = np.array([sum(map(len, chunks)) for chunks in encoded])
        ids = pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts),
            np.concatenate([np.zeros(0, np.int32), *chain(*encoded)]),
        )
        if not with_decoded:
            return build_struct_array(ids=ids)
        return build_struct_array(
            ids=ids,
            decoded=pa.array(
                ["".join(broadcast_vocab.value.decode(chunks)) for chunks in encoded]
            ),
        )

    output_schema = (
        "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    )
    tokens = text_function(documents.sparkSession, encode, output_schema, _SHARD_BYTES)(
        "text"
    )
    return documents.select("doc_id", tokens.alias("tokens")).select(
        "doc_id", "tokens.*"
    )


def decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Column | str], Column]:
    """Return a UDF that decodes arrays of token ids to text. Null arrays yield null, and null ids are skipped."""
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def decode_row(ids: pa.ListScalar) -> str | None:
        if not ids.is_valid:
            return None
        non_null_ids = ids.values.drop_null().to_numpy()
        return "".join(
            broadcast_vocab.value.decode(
                non_null_ids[start : start + _STRETCH]
                for start in range(0, len(non_null_ids), _STRETCH)
            )
        )

    def decode(rows: pa.Array) -> pa.Array:
        return pa.array(map(decode_row, rows), pa.string())

    ship_package(spark)
    return F.arrow_udf(decode, "string")


def _require_supported(is_supported: bool, component: str) -> None:
    if not is_supported:
        raise ValueError(f"The tokenizer file has an unsupported {component}.")


def _byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _flatten_steps(component: dict | None, key: str) -> list[dict]:
    if component is None:
        return []
    return (
        [step for child in component[key] for step in _flatten_steps(child, key)]
        if component["type"] == "Sequence"
        else [component]
    )


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        return _lower_each_character
    _require_supported(
        step == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        "normalizer",
    )
    # Skip single spaces: they make up nearly all matches of the configured pattern and need no replacement.
    return partial(regex.compile(r"\s{2,}|[^\S ]").sub, " ")


def _lower_each_character(text: str) -> str:
    """Lowercase each character independently, so a word-final capital sigma doesn't become a final sigma."""
    return text.replace("Σ", "σ").lower()


def _get_pretokenizer_pattern(steps: list[dict]) -> str:
    _require_supported(
        bool(steps)
        and steps[-1]["type"] == "ByteLevel"
        and not steps[-1]["add_prefix_space"],
        "pre-tokenizer",
    )
    *split_steps, byte_level = steps
    if byte_level.get("use_regex", True):
        _require_supported(not split_steps, "pre-tokenizer")
        return _BYTE_LEVEL_WORD_PATTERN
    no_whitespace_pattern = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    supported_split = {
        "type": "Split",
        "pattern": {"Regex": no_whitespace_pattern},
        "behavior": "Removed",
        "invert": True,
    }
    _require_supported(split_steps == [supported_split], "pre-tokenizer")
    return no_whitespace_pattern


def _spellings(
    ids: dict[str, int], decoder_step: dict | None, alphabet: list[str]
) -> tuple[bytes, pa.Array]:
    """Return the token separator and a lookup table from token id to bytes, each prefixed with the separator."""
    _require_supported(
        decoder_step is None or decoder_step["type"] == "ByteLevel", "decoder"
    )
    separator = b"" if decoder_step else b" "
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    token_bytes = [b""] * (max(ids.values()) + 1)
    for token, token_id in ids.items():
        is_byte_encoded = decoder_step and char_to_byte.keys() >= set(token)
        token_bytes[token_id] = separator + (
            bytes(map(char_to_byte.get, token)) if is_byte_encoded else token.encode()
        )
    return separator, pa.array(token_bytes, pa.large_binary())
