"""Test PII detection against a plain regex reference. All addresses, numbers and keys are synthetic."""

import random
import re

from tests.llm.support import (
    assert_rows,
    create_df,
    read_input_rows,
    numbered,
    get_executed_plan,
    sha256,
    write_tables,
)
from wardbook.llm import pii, queries


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(float(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_seed_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_identifiers(spark, texts: list[str], **config) -> set[str]:
    rows = pii.find_personal_data(
        create_df(spark, list(enumerate(texts))), pii.BootstrapConfig(**config)
    ).collect()
    return {
        texts[doc_id][span.start : span.end]
        for doc_id, spans in rows
        for span in spans
        if span.kind == "identifier"
    }


def test_seed_spans_equal_valid_leftmost_regex_matches(spark, tmp_path, data_dir):
    rng = random.Random(1)
    fragments = [
        *"a@.. -+()😀é\n",
        "1",
        "25",
        "256",
        "007",
        "x.y",
        "4111 1111 1111 1111",
        "+44 20 7946",
        "1.2.3",
        "a@b.c",
    ]
    texts = [
        "😀 ann@example.org, 10.0.0.255 and 4111-1111-1111-1111 or +1 (555) 010-9999.",
        "a@b.c+d@e.f_g@h.i",
        "1.2.3.4.5.6.7.8 300.1.1.1 1.1.1.0000000000000000000000000255 9.9.9.99999999999999999999999",
        "+4111111111111111 +378282246310005 4111 1111 1111 1112 1.2.3.4@example.org",
        "7 " * 20_000
        + "me@"
        + "sub." * 20_000
        + "org +1"
        + "-" * 20_000
        + " "
        + "ab-" * 20_000
        + "1",
        "x@example.org " * 3000,
        *["".join(rng.choices(fragments, k=25)) for _ in range(400)],
        *[text for _, text in read_input_rows(data_dir, "documents")],
    ]
    rows = numbered(texts)
    result_df = queries.personal_data(
        spark, write_tables(tmp_path, documents=rows)
    ).cache()

    def build_expected_row(doc_id, text):
        spans = find_seed_spans(text)
        counts = [sum(kind == span_kind for span_kind, _, _ in spans) for kind in RULES]
        return (
            doc_id,
            *counts,
            sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)),
        )

    assert_rows(result_df.drop("spans"), [build_expected_row(*row) for row in rows])
    for row in result_df.collect():
        spans = [span.split(":") for span in row.spans.split(",") if span]
        seeds = [span for span in spans if span[0] in RULES]
        assert sha256(",".join(map(":".join, seeds))) == row.base_sha256
        for _, start, end in (span for span in spans if span[0] not in RULES):
            assert all(
                int(end) <= int(seed[1]) or int(seed[2]) <= int(start) for seed in seeds
            )
    result_df.unpersist()


def test_confidence_propagates_one_pattern_per_iteration(spark):
    texts = [
        *[f"Reach me at: user{n}@example.org today" for n in range(40)],
        *[f"Reach me at: chat_{n}x today" for n in range(100, 108)],
        *[f"her handle= chat_{n}x ;" for n in range(100, 108)],
        "her handle= ZK-77-1234 ;",
        *[f"see order A-{n}-B there" for n in range(1000, 1010)],
        "see order 10.0.0.1 there",
        "Reach me at: home today",
    ]
    chat_handles = {f"chat_{n}x" for n in range(100, 108)}
    assert (
        find_identifiers(spark, texts, iterations=1, min_confidence=0.6) == chat_handles
    )
    assert find_identifiers(
        spark, texts, iterations=2, min_confidence=0.6
    ) == chat_handles | {"ZK-77-1234"}


def test_duplicates_of_one_seed_yield_no_identifiers(spark):
    assert (
        find_identifiers(
            spark,
            ["mail bo@example.org now"] * 50 + ["mail AB-12345 now"],
            iterations=1,
        )
        == set()
    )


def test_duplicate_rows_are_aggregated_before_first_shuffle(spark):
    plan = get_executed_plan(
        pii._matches(create_df(spark, [(None, "mail bo@example.org now")] * 50))
    )
    assert "HashAggregate" in plan.rpartition("Exchange")[2]


def test_mention_extraction_uses_no_python_udfs(spark):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(
            pii._extract_mentions(create_df(spark, [(1, "a@example.org")]))
        ),
    )
