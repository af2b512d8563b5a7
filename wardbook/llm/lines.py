"""Remove boilerplate lines whose template recurs across documents.

Lines are grouped in a fixed-depth tree, as in the Drain log parser (He et al., 2017): first by
token count, then by leading tokens. Tokens containing a digit, ``@`` or ``://`` are masked as
variables up front. Within a leaf, a line's fields with the highest support among the leaf's distinct
lines stay constant, and the rest also become variables.

Drain compares each line with earlier ones. Counting fields instead makes the result independent of
line order, and lets a leaf of any size be aggregated without collecting it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.arrays import (
    build_list_array,
    mix64,
    lengths_to_offsets,
    find_run_ids,
    concat_ranges,
    run_sums,
    build_struct_array,
)
from wardbook.llm.rows import document_key, unique_column_name
from wardbook.llm.texts import WHITESPACE, TextBatch, text_function, hash_words
from wardbook.operators.lookup import join_lookup
from wardbook.scratch import materialize, create_scratch_folder

_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"
_WILDCARD = np.uint64(0)
# A shape is the hash of a whole line after masking; a field is the hash of a single token.
_PARSED_LINES_SCHEMA = (
    "array<struct<line int, leaf long, shape long, fields array<long>>>"
)
_BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class TemplateTree:
    """Settings for matching lines to templates and classifying templates as boilerplate.

    The first ``leading_tokens`` tokens select the leaf. Each remaining token is a separate field, regardless of
    line length. ``similarity`` is the minimum fraction of a line's fields, including leading tokens, that stay
    constant. A template is recurring if it appears in at least ``min_documents`` distinct texts; exact duplicate
    documents count once. With ``keep_first``, a template's lines are kept in the text with the smallest id.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5
    keep_first: bool = False

    def parse(self, texts: TextBatch) -> pa.ListArray:
        """Parse the non-blank lines of each text. Lines containing only variable tokens are not masked."""
        words = texts.words(WHITESPACE)
        newlines = np.flatnonzero(texts.octets == ord("\n"))
        offsets = np.unique(
            np.concatenate([words.offsets, np.searchsorted(words.starts, newlines)])
        )
        starts, counts = offsets[:-1], np.diff(offsets)
        text_idx = find_run_ids(words.offsets, starts)
        line_numbers = np.searchsorted(
            newlines, words.starts[starts]
        ) - np.searchsorted(newlines, texts.offsets[text_idx])

        vocabulary, tokens = words.numbered()
        is_variable = pc.match_substring_regex(
            vocabulary, _VARIABLE_TOKEN_PATTERN
        ).to_numpy(zero_copy_only=False)[tokens]
        is_variable &= np.repeat(
            run_sums(is_variable, offsets, np.int64) < counts, counts
        )
        hashes = np.where(is_variable, _WILDCARD, hash_words(vocabulary)[tokens])
        # Each token is hashed with its position, so the hash of a token range is the difference of two prefix sums.
        prefix_sums = np.cumulative_sum(
            mix64(hashes + concat_ranges(1, counts).view(np.uint64)),
            include_initial=True,
        )

        n_leading = np.minimum(counts, self.leading_tokens)
        leaf = mix64(
            prefix_sums[starts + n_leading]
            - prefix_sums[starts]
            + counts.view(np.uint64)
        )
        shape = mix64(prefix_sums[starts + counts] - prefix_sums[starts] + leaf)
        field_hashes = hashes[concat_ranges(starts + n_leading, counts - n_leading)]
        fields = pa.ListArray.from_arrays(
            lengths_to_offsets(counts - n_leading), field_hashes.view(np.int64)
        )
        parsed = build_struct_array(
            line=line_numbers,
            leaf=leaf.view(np.int64),
            shape=shape.view(np.int64),
            fields=fields,
        )
        return build_list_array(parsed, text_idx, len(texts))


def find_recurring_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return the lines to drop: ``document`` (``doc_id`` and ``digest``), zero-based ``line`` and ``template`` id."""
    spark = documents.sparkSession
    folder = create_scratch_folder(spark, "templates")
    with create_scratch_folder(spark, "lines") as staging_folder:
        frequent_leaves = materialize(
            _find_frequent_leaves(documents, tree), staging_folder
        )
        lines = materialize(
            _get_lines_in_leaves(frequent_leaves, documents, tree), staging_folder
        )
        templates = _derive_templates(
            lines.select("leaf", "shape", "fields").distinct(), tree
        )
        lines = join_lookup(
            lines.select("document", "line", "shape"), templates, ["shape"]
        ).drop("shape")
        lines = materialize(lines, folder)

    template_texts = lines.groupBy("template", "document.digest").agg(
        F.min("document.doc_id").alias("doc_id")
    )
    first_digest = F.min(F.struct("doc_id", "digest"))["digest"]
    stats = template_texts.groupBy("template").agg(
        F.count("*").alias("texts"), first_digest.alias("first_digest")
    )
    recurring = join_lookup(
        lines, stats.filter(F.col("texts") >= tree.min_documents), ["template"]
    )
    if tree.keep_first:
        recurring = recurring.filter("document.digest != first_digest")
    return recurring.select("document", "line", "template")


def deduplicate_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` with recurring lines removed, and ``dropped_lines`` (line numbers).

    Lines are split on line feeds. Blank lines are kept, null text stays null, and a text with every line removed
    becomes empty. Repeats within one document don't count as recurring. Duplicate rows are preserved.
    """
    return _strip_recurring_lines(
        documents.select("doc_id", "text"), tree, "dropped_lines"
    )


def drop_recurring_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Remove recurring lines as in :func:`deduplicate_lines`, and drop rows that contained only boilerplate."""
    dropped_col = unique_column_name(documents, "dropped_lines")
    cleaned = _strip_recurring_lines(documents, tree, dropped_col)
    return cleaned.filter((F.size(dropped_col) == 0) | F.col("text").rlike(r"\S")).drop(
        dropped_col
    )


def _strip_recurring_lines(
    documents: DataFrame, tree: TemplateTree, dropped_col: str
) -> DataFrame:
    join_key = unique_column_name(documents, "document")
    dropped = F.col(dropped_col)
    line_numbers = find_recurring_lines(documents, tree).groupBy(
        F.col("document").alias(join_key)
    )
    line_numbers = line_numbers.agg(
        F.array_sort(F.collect_set("line")).alias(dropped_col)
    )
    lines = F.col(unique_column_name(documents, "lines"))
    retained_slices = F.zip_with(
        F.array_prepend(dropped, -1),
        F.array_append(dropped, F.size(lines)),
        lambda prev_idx, next_idx: F.slice(
            lines, prev_idx + 2, next_idx - prev_idx - 1
        ),
    )
    text = F.when(dropped.isNull(), F.col("text")).otherwise(
        F.array_join(F.flatten(retained_slices), "\n")
    )
    return (
        documents.withColumn(join_key, document_key())
        .join(line_numbers, join_key, "left")
        .withColumn(
            unique_column_name(documents, "lines"),
            F.when(dropped.isNotNull(), F.split("text", "\n")),
        )
        .withColumns({"text": text, dropped_col: F.coalesce(dropped, F.array())})
        .drop(join_key, unique_column_name(documents, "lines"))
    )


def _find_frequent_leaves(documents: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each ``leaf`` with enough lines to contain a recurring template."""

    def extract_leaves(texts: TextBatch) -> pa.ListArray:
        parsed = tree.parse(texts)
        return pa.ListArray.from_arrays(parsed.offsets, parsed.values.field("leaf"))

    leaves = text_function(documents.sparkSession, extract_leaves, "array<long>")(
        "text"
    )
    counts = (
        documents.select(F.explode_outer(leaves).alias("leaf"))
        .dropna()
        .groupBy("leaf")
        .count()
    )
    return counts.filter(F.col("count") >= tree.min_documents).select("leaf")


def _get_lines_in_leaves(
    leaves: DataFrame, documents: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return the parsed lines that belong to ``leaves``, each with its ``document`` key.

    A bitmap prefilter keeps the tokens of most other lines out of the shuffle. It has no
    false negatives, and the join removes its false positives.
    """
    word_idx = F.pmod(F.shiftright("leaf", 6), _BITMAP_WORDS).alias("word")
    bitmasks = (
        leaves.groupBy(word_idx)
        .agg(F.expr("bit_or(shiftleft(1L, int(leaf & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap_words = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap_words[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    bitmap = documents.sparkSession.sparkContext.broadcast(bitmap_words)

    def prefilter_lines(texts: TextBatch) -> pa.ListArray:
        parsed = tree.parse(texts)
        leaf = parsed.values.field("leaf").to_numpy()
        mask = (bitmap.value[(leaf >> 6) % len(bitmap.value)] >> (leaf & 63)) & 1 == 1
        return build_list_array(
            parsed.values.filter(mask),
            parsed.value_parent_indices().to_numpy()[mask],
            len(texts),
        )

    parse_udf = text_function(
        documents.sparkSession, prefilter_lines, _PARSED_LINES_SCHEMA
    )
    parsed = documents.select(
        document_key().alias("document"), parse_udf("text").alias("lines")
    )
    return join_lookup(
        parsed.select("document", F.inline_outer("lines")), leaves, ["leaf"]
    )


def _derive_templates(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Map each ``shape`` to a ``template``: a hash of its leaf and its highest-support fields, including ties."""
    field_keys = ["leaf", "position", "value"]
    fields = shapes.select(
        "leaf", "shape", F.posexplode_outer("fields").alias("position", "value")
    )
    shared_counts = fields.groupBy(*field_keys).count().filter("count > 1")
    field = F.struct(
        F.coalesce("count", F.lit(1)).alias("support"), "position", "value"
    )
    with_support = join_lookup(fields, shared_counts, field_keys, "left").groupBy(
        "leaf", "shape"
    )
    with_support = with_support.agg(F.sort_array(F.collect_list(field)).alias("fields"))

    n_required = (
        F.ceil(F.round((F.size("fields") + tree.leading_tokens) * tree.similarity, 9))
        - tree.leading_tokens
    )
    min_support = F.get("fields.support", (F.size("fields") - n_required).cast("int"))
    # Use slice because filter would recompute min_support for each field, which is quadratic in line length.
    constants = F.slice(
        "fields",
        F.array_position("fields.support", min_support).cast("int"),
        F.size("fields"),
    )
    return with_support.select("shape", F.xxhash64("leaf", constants).alias("template"))
