"""Test the BPE merge transducer and vocabularies against the ``tokenizers`` library. All texts are synthetic."""

import json
import os
import random
from functools import cache
from itertools import chain, count, islice
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_rows,
    create_df,
    read_input_rows,
    numbered,
    sha256,
    write_tables,
)
from wardbook.llm import bpe, queries
from wardbook.llm.transducer import MergeTransducer

WITH_WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
SPACES = " \n\t\r\x1c\x85\xa0\u2003\u200b"
MARKS = "\u0301\u0327\u0898"
RECENT = "\u0558\u1c89\ua7cb😀"
TEXT_FRAGMENTS = [
    *"abcdeTHSΣσİßé1²'!.,中",
    *SPACES,
    *MARKS,
    *RECENT,
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
    "<|",
    "</w>",
]


@cache
def both(name: str) -> tuple[bpe.Vocabulary, Tokenizer]:
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )
    return bpe.Vocabulary(json.loads(tokenizer_json)), Tokenizer.from_str(
        tokenizer_json
    )


def random_merges(rng: random.Random) -> list[tuple[int, int, int]]:
    merges: dict[tuple[int, int], int] = {}
    for _ in range(rng.randint(0, 14)):
        num_symbols = rng.choice([3, 3 + len(merges)])
        merges.setdefault(
            (rng.randrange(num_symbols), rng.randrange(num_symbols)), 3 + len(merges)
        )
    return [(*pair, merged) for pair, merged in merges.items()]


def apply_merges_sequentially(
    merges: list[tuple[int, int, int]], symbols: list[int]
) -> list[int]:
    text = "".join(map(chr, symbols))
    for left, right, merged in merges:
        text = text.replace(chr(left) + chr(right), chr(merged))
    return list(map(ord, text))


def test_streaming_tokenization_matches_sequential_merges():
    rng = random.Random(1)
    for _ in range(400):
        merges = random_merges(rng)
        word = rng.choices(range(3), weights=[rng.random() for _ in range(3)], k=300)
        assert list(MergeTransducer(merges).tokens(word)) == apply_merges_sequentially(
            merges, word
        )


def test_lookahead_equals_merge_chain_length():
    backward_merges = [(4 - step, 5 - step, 10 + step) for step in range(5)]
    assert (
        MergeTransducer(backward_merges).merge(range(5))[0]
        != MergeTransducer(backward_merges).merge(range(6))[0]
    )
    assert MergeTransducer(backward_merges).lookahead == 5
    assert MergeTransducer(backward_merges[::-1]).lookahead == 1
    with pytest.raises(ValueError, match="after its first use"):
        MergeTransducer([(5, 0, 6), (0, 1, 5)])


def test_emits_tokens_from_infinite_input_with_bounded_lookahead():
    transducer = both(WITH_WORD_ENDS)[0].transducer
    positions = count()
    tokens = list(
        islice(transducer.tokens(64 + position % 26 for position in positions), 10)
    )
    assert len(tokens) == 10 and next(positions) <= 3 * transducer.lookahead


@pytest.mark.parametrize("name", [WITH_WORD_ENDS, BYTE_LEVEL])
def test_encode_and_decode_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(bpe, "_STRETCH", 7)
    (vocabulary, reference), rng = both(name), random.Random(2)
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(1000)],
    ]
    for text in [*texts, "".join(rng.choices("etaoinshr", k=20_000))]:
        ids = reference.encode(text, add_special_tokens=False).ids
        assert list(chain(*vocabulary.encode(text))) == ids, repr(text)
        assert "".join(vocabulary.decode([ids])) == reference.decode(
            ids, skip_special_tokens=False
        )


@pytest.mark.parametrize("name", [WITH_WORD_ENDS, BYTE_LEVEL])
def test_incremental_decoding_handles_split_and_invalid_characters(name):
    (vocabulary, reference), rng = both(name), random.Random(3)
    for _ in range(100):
        ids = [
            *rng.choices(range(300), k=20),
            999_999,
            *reference.encode("😀中", add_special_tokens=False).ids[:-1],
        ]
        assert "".join(vocabulary.decode([token] for token in ids)) == reference.decode(
            ids, skip_special_tokens=False
        )


def test_byte_level_vocabulary_round_trips_text(spark):
    vocabulary = both(BYTE_LEVEL)[0]
    rows = list(enumerate(EDGE_CASE_TEXTS))
    encoded_df = bpe.tokenize(create_df(spark, rows), vocabulary).union(
        spark.sql("VALUES (-1, NULL), (-2, array(NULL, 64))")
    )
    decoded_df = encoded_df.select("doc_id", bpe.decoder(spark, vocabulary)("ids"))
    assert_rows(
        decoded_df,
        [*[(doc_id, text or "") for doc_id, text in rows], (-1, None), (-2, "a")],
    )


def test_token_digests_match_reference_tokenizer(spark, tmp_path, data_dir):
    rows = numbered([text for _, text in read_input_rows(data_dir, "documents")[:200]])
    reference = both(WITH_WORD_ENDS)[1]

    def build_expected_row(doc_id, text):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        return (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, skip_special_tokens=False)),
        )

    assert_rows(
        queries.token_digests(spark, write_tables(tmp_path, documents=rows)),
        [build_expected_row(*row) for row in rows],
    )


def test_rejects_unsupported_tokenizer_model():
    with pytest.raises(ValueError, match="unsupported model"):
        bpe.Vocabulary({"model": {"type": "Unigram"}})
