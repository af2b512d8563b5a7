"""Test SimHash fingerprints and the trie self-join against a brute-force reference. All texts are synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    assert_rows,
    create_df,
    read_input_rows,
    numbered,
    get_executed_plan,
    generate_text,
    split_on_whitespace,
    write_tables,
)
from wardbook.llm import queries
from wardbook.llm.simhash import drop_near_duplicates
from wardbook.llm.trie_join import hamming_links


def reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if bit_counts[bit] * 2 > len(hashes))


def brute_force_hamming_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_components(
    nodes: set[int], links: list[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in links:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def collect_hamming_links(
    spark, fingerprints: set[int], max_distance: int, limit: int
) -> list[tuple[int, int]]:
    df = spark.createDataFrame(
        pa.table(
            {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
        )
    )
    return [
        (a % 2**64, b % 2**64)
        for a, b in hamming_links(df, max_distance, limit).collect()
    ]


def flip_random_bits(
    rng: random.Random, value: int, num_bits: int, positions: range = range(64)
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))


@pytest.mark.parametrize(
    ("distance", "limit"),
    [(4, 100_000), (4, 150), (7, 100_000), (1, 100_000), (0, 100_000)],
)
def test_hamming_links_match_brute_force_connected_components(
    spark, settings, distance, limit
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(distance)
    values = {0, 1, 2**63, 2**64 - 1}
    for _ in range(300):
        values |= {
            center := rng.getrandbits(64),
            flip_random_bits(rng, center, distance + rng.randint(0, 1)),
        }
    for _ in range(300):
        values |= {
            center := rng.getrandbits(50),
            flip_random_bits(rng, center, distance + rng.randint(0, 1), range(52)),
        }
    assert reference_components(
        values, collect_hamming_links(spark, values, distance, limit)
    ) == reference_components(values, brute_force_hamming_pairs(values, distance))


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    rng = random.Random(1)
    fingerprints = {
        flip_random_bits(rng, 0x0123456789ABCDEF, rng.randint(0, 2))
        for _ in range(6000)
    }
    links = collect_hamming_links(spark, fingerprints, 4, 100_000)
    assert len(set(reference_components(fingerprints, links).values())) == 1 and len(
        links
    ) < 5 * len(fingerprints)


def test_fingerprints_and_components_match_brute_force(spark, tmp_path, data_dir):
    words = generate_text(1, 3000).split()
    overlapping_texts = [
        " ".join(words[start : start + 1000]) for start in range(0, 600, 4)
    ]
    sample_texts = [text for _, text in read_input_rows(data_dir, "documents")]
    rows = numbered(
        ["One  two\tTHREE", "one two three", *overlapping_texts, *sample_texts]
    )
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    components = reference_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, 4)
    )
    assert any((a ^ b).bit_count() > 4 for a in fingerprints for b in components[a])

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    result_df = queries.near_duplicate_groups(
        spark, write_tables(tmp_path, documents=rows)
    )
    assert_rows(
        result_df,
        [
            (doc_id, f"{value:016x}", get_min_doc_id(value))
            for doc_id, value in doc_fingerprints
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    page = generate_text(1, 5000)
    other_page = generate_text(2, 50)
    docs_df = create_df(
        spark,
        [
            (5, page),
            (3, page + " more"),
            (3, page + " more"),
            (3, other_page),
            (7, None),
            (8, " "),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(3, page + " more"), (3, other_page), (7, None)]
    assert_rows(
        deduped_df.select("doc_id", "text", "document"),
        [(*row, "document") for row in expected],
    )


@pytest.mark.parametrize(("threshold", "shuffles"), [("64m", 0), ("2k", 1)])
def test_text_column_is_shuffled_at_most_once(
    spark, settings, tmp_path, threshold, shuffles
):
    rows = [(n, generate_text(n // 2, 20)) for n in range(1000)]
    deduped_df = drop_near_duplicates(
        queries.read_table(spark, write_tables(tmp_path, documents=rows), "documents")
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    deduped_df = deduped_df.select("doc_id", "text")
    assert_rows(deduped_df, rows[::2])
    final_plan = get_executed_plan(deduped_df).split("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"Exchange hashpartitioning.*\n.*\btext#", final_plan))
        == shuffles
    )
