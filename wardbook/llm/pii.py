"""Detect PII by bootstrapping context patterns, using only built-in Spark functions.

Emails, IP addresses, card numbers and phone numbers are matched by format and serve as seeds. Their
surrounding words become patterns. Confidence propagates through a bipartite graph of patterns and candidate
identifiers, so trusted patterns can discover identifiers in formats that no rule covers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.rows import document_key
from wardbook.operators.lookup import join_lookup
from wardbook.scratch import materialize, create_scratch_folder
from wardbook.sources.files import TemporaryFolder

# Use decimals so that confidence sums don't depend on row order.
_CONFIDENCE_TYPE = "decimal(7, 6)"
_CONTEXT_CHARACTERS = 64


@dataclass(frozen=True)
class _Recognizer:
    """Detection rule for one entity type. ``clue`` is a cheap prefilter regex found in every ``pattern`` match."""

    kind: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.concat(value, F.lit(".")).rlike(
        r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){4}\z"
    )


def _is_card_number(value: Column) -> Column:
    digits = _extract_digits(value)
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    terms = F.transform(
        reversed_digits,
        lambda d, i: F.when(i % 2 == 0, d).when(d < 5, d * 2).otherwise(d * 2 - 9),
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(F.length(digits).between(12, 19), passes_luhn).otherwise(False)


# Possessive quantifiers avoid stack overflows on long matches; lookbehinds keep scans linear. Neither affects results.
_SEED_RECOGNIZERS = (
    _Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    _Recognizer(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    _Recognizer("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    _Recognizer(
        "phone",
        "[+]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)
# Candidate identifiers: alphanumeric runs joined by punctuation, or digit groups. Must contain a digit or an @.
_CANDIDATE_RECOGNIZER = _Recognizer(
    "identifier",
    "[0-9@]",
    r"(?<![\p{L}0-9])(?<![\p{L}0-9][._@/+-])(?=(?:\p{L}++[._/+-]?)*+[0-9@])"
    r"[\p{L}0-9]++(?:[._@/+-][\p{L}0-9]++|(?<=[0-9]) [0-9]++(?!\p{L}))*+",
    lambda value: F.length(value) >= 6,
)
_RECOGNIZERS = (*_SEED_RECOGNIZERS, _CANDIDATE_RECOGNIZER)
SEED_KINDS = tuple(recognizer.kind for recognizer in _SEED_RECOGNIZERS)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for confidence propagation, which runs for ``iterations`` rounds.

    A pattern's confidence is the sum of its distinct instances' confidences, divided by their count plus the
    smoothing term ``doubt``. Patterns at or above ``min_confidence`` are trusted, and a non-seed instance takes the
    confidence of its best trusted pattern. With the defaults, five seeds are enough to accept one unknown instance.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    doubt: int = 1


def find_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``confidence``).

    Spans are sorted by start and kind. Offsets are zero-based, end-exclusive and measured in code points.
    Seeds are the leftmost non-overlapping matches of each kind that pass validation, and may overlap seeds
    of other kinds. Discovered spans have the kind ``identifier`` and never overlap a seed; once a string is
    discovered, all its occurrences are tagged. Null and empty texts have no spans. Duplicate rows are
    preserved but don't increase confidence.
    """
    keyed = documents.select("doc_id", document_key().alias("document"))
    with_spans = join_lookup(
        keyed, _find_pii_spans(documents, config), ["document"], "left"
    )
    return with_spans.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _find_pii_spans(documents: DataFrame, config: BootstrapConfig) -> DataFrame:
    folder = create_scratch_folder(documents.sparkSession, "personal-data")
    mentions = materialize(_extract_mentions(documents), folder)
    edges = mentions.select(
        F.explode_outer("patterns").alias("pattern"), "value", "is_seed"
    )
    edges = materialize(
        edges.groupBy("pattern", "value").agg(F.max("is_seed").alias("is_seed")), folder
    )
    trusted_mentions = join_lookup(
        mentions, _find_trusted_instances(edges, config, folder), ["value"]
    )
    sorted_spans = F.array_sort(
        F.collect_list(F.struct("start", "form", "end", "confidence"))
    )
    kinds = F.lit([recognizer.kind for recognizer in _RECOGNIZERS])

    def format_span(span: Column) -> Column:
        fields = {
            "kind": kinds[span["form"]],
            "start": span["start"],
            "end": span["end"],
        }
        fields["confidence"] = span["confidence"].cast("double")
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return trusted_mentions.groupBy("document").agg(
        F.transform(sorted_spans, format_span).alias("spans")
    )


def _find_trusted_instances(
    edges: DataFrame, config: BootstrapConfig, folder: TemporaryFolder
) -> DataFrame:
    """Return each ``value`` that is a seed or is extracted by a trusted pattern, with its ``confidence``."""
    seeds = edges.filter("is_seed").select(
        "value", F.lit(1).cast(_CONFIDENCE_TYPE).alias("confidence")
    )
    pattern_edges = edges.filter("pattern IS NOT NULL").select("pattern", "value")
    confidence = (
        (F.sum("confidence") / (F.count("*") + config.doubt))
        .cast(_CONFIDENCE_TYPE)
        .alias("confidence")
    )
    instances = seeds.distinct()
    for _ in range(config.iterations):
        patterns = (
            join_lookup(pattern_edges, instances, ["value"], "left")
            .groupBy("pattern")
            .agg(confidence)
        )
        extracted = join_lookup(
            pattern_edges,
            patterns.filter(F.col("confidence") >= config.min_confidence),
            ["pattern"],
        )
        trusted = seeds.unionByName(extracted.drop("pattern"))
        best_scores = trusted.groupBy("value").agg(
            F.max("confidence").alias("confidence")
        )
        instances = materialize(best_scores, folder)
    return instances


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Return the offsets and context patterns of each seed, and of each candidate that doesn't overlap a seed."""
    recognizer_id = F.col("form")
    value = F.col("value")
    offset_window = (
        Window.partitionBy("document", "form")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = _matches(documents).withColumn(
        "end", F.sum(F.col("gap") + F.length(value)).over(offset_window)
    )
    is_valid = F.coalesce(
        *[
            F.when(recognizer_id == i, rule.is_valid(value))
            for i, rule in enumerate(_RECOGNIZERS)
        ]
    )
    valid_matches = with_offsets.filter(is_valid).withColumns(
        {
            "start": F.col("end") - F.length(value),
            "is_seed": recognizer_id < len(_SEED_RECOGNIZERS),
        }
    )

    doc_window = Window.partitionBy("document")
    prev_seed_end = F.max(F.when(F.col("is_seed"), F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(F.col("is_seed"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    is_disjoint = F.coalesce(prev_seed_end <= F.col("start"), F.lit(True)) & F.coalesce(
        next_seed_start >= F.col("end"), F.lit(True)
    )
    mentions = valid_matches.withColumn("apart", is_disjoint).filter("is_seed OR apart")
    return mentions.select(
        "document",
        "form",
        "start",
        "end",
        "value",
        "is_seed",
        _extract_context_patterns().alias("patterns"),
    )


def _matches(documents: DataFrame) -> DataFrame:
    """Return every recognizer match with its index, the length of the preceding ``gap`` and its context."""
    text = F.col("text")

    def apply_recognizer(recognizer: _Recognizer) -> Column:
        values = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
        gaps = F.split(text, recognizer.pattern)
        return F.when(
            text.rlike(recognizer.clue),
            F.struct(values.alias("values"), gaps.alias("gaps")),
        )

    prefiltered = documents.filter(text.rlike(_CANDIDATE_RECOGNIZER.clue)).select(
        document_key().alias("document"), text
    )
    scans = prefiltered.select(
        "document",
        F.posexplode(F.array(*map(apply_recognizer, _RECOGNIZERS))).alias(
            "form", "scan"
        ),
    )
    next_gaps = F.slice("scan.gaps", 2, F.size("scan.values")).alias("following")
    with_context = scans.select(
        "document", "form", "scan.values", "scan.gaps", next_gaps
    )
    indexed_match = F.posexplode(F.arrays_zip("values", "gaps", "following")).alias(
        "number", "at"
    )
    exploded = with_context.select("document", "form", indexed_match)
    matches = exploded.filter("at.values IS NOT NULL").select(
        "document",
        "form",
        "number",
        F.col("at.values").alias("value"),
        F.length("at.gaps").alias("gap"),
        F.right("at.gaps", F.lit(_CONTEXT_CHARACTERS)).alias("before"),
        F.left("at.following", F.lit(_CONTEXT_CHARACTERS)).alias("after"),
    )
    # Deduplicate map-side first, so a heavily duplicated row doesn't cause partition skew.
    return matches.distinct().repartition("document")


def _extract_context_patterns() -> Column:
    """Build patterns from a mention's previous word, previous two words and adjacent words, keeping punctuation."""

    def normalize(col_name: str) -> Column:
        return F.regexp_replace(
            F.regexp_replace(F.lower(col_name), "[0-9]+", "0"), r"\s+", " "
        )

    def build_pattern(before: Column, after: Column | None = None) -> Column:
        parts = [before] if after is None else [before, after]
        nullable_parts = [F.nullif(part, F.lit("")) for part in parts]
        return F.concat(nullable_parts[0], F.lit("{}"), *nullable_parts[1:])

    # A start-anchored regex on the reversed text is much cheaper than an end-anchored regex.
    reversed_before = F.reverse(normalize("before"))
    unigram, bigram = (
        F.reverse(F.regexp_extract(reversed_before, regex, 0))
        for regex in (r"\A ?\S+", r"\A ?\S+ \S+")
    )
    next_word = F.regexp_extract(normalize("after"), r"\A ?\S+", 0)
    return F.array_compact(
        F.array(
            build_pattern(unigram),
            build_pattern(bigram),
            build_pattern(unigram, next_word),
        )
    )
