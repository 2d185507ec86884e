"""Detect and mask personally identifiable information (PII) using only built-in Spark functions.

A recognizer's regex finds candidate spans, its validator confirms them, and nearby context words raise the score.
Everything is a single column expression, with no shuffle and no Python on the executors. All patterns run in
linear time, and none recurses on long runs of digits or letters.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    explode,
    forall,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from txnrisk.llm.corpus import text_or_empty
from txnrisk.llm.expressions import let, prefix_scan

MIN_SCORE = 0.5
CONTEXT_BONUS = 0.35
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


class Recognizer(NamedTuple):
    """Detection rule for one kind of PII. ``clue`` is a cheap prefilter regex that must match if ``pattern`` does."""

    kind: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context_words: str


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _always_valid(match: Column) -> Column:
    return lit(True)


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and passes the Luhn check."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    def is_valid(digits: Column) -> Column:
        checksum = aggregate(
            transform(split(reverse(digits), ""), compute_luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(match), is_valid)


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 characters, ignoring spaces, and passes the IBAN mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    def is_valid(iban: Column) -> Column:
        rotated = concat(substring(iban, 5, 30), substring(iban, 1, 4))
        return length(iban).between(15, 34) & (
            aggregate(split(rotated, ""), lit(0), update_remainder) == 1
        )

    return let(replace(match, lit(" ")), is_valid)


def is_ip_address(match: Column) -> Column:
    """Check that no octet exceeds 255."""
    return forall(
        split(match, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Check that the area, group and serial numbers are in the valid ranges for a US SSN."""
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


_CARD_CONTEXT_WORDS = (
    "card|credit|debit|visa|mastercard|amex|kreditkarte|karte|carte|tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|mobile|cell|fax|call|telefon|téléphone|teléfono"
)

# Valid matches from these recognizers always reach MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        0.8,
        "email|e-mail|mail|contact|write|courriel|correo",
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        is_ip_address,
        0.6,
        "ip|ipv4|address|host|server|client|adresse|dirección",
    ),
    Recognizer(
        "card",
        "[0-9][ -]?[0-9]",
        "[0-9](?:[ -]?[0-9]){12,}+",
        is_card_number,
        0.65,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_phone_number,
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
)

# Additional PII kinds, plus card and phone numbers adjacent to other digits. The last two require a context word.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        "[A-Z][0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4})(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}+\b){2,7}+)\b",
        is_iban,
        0.8,
        "iban|bank|account|konto|compte|cuenta",
    ),
    Recognizer(
        "listed_card",
        "[0-9]{4}",
        r"(?<![0-9A-Za-z])(?:[0-9]{13,19}+|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9A-Za-z])",
        is_card_number,
        0.55,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"\([0-9]{3}\)",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        is_phone_number,
        0.55,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "plain_phone",
        "[0-9]{3}",
        r"(?<![0-9A-Za-z+.-])0?[0-9]{3}[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9A-Za-z])",
        is_phone_number,
        0.25,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        "-[0-9]{2}-",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        is_social_security_number,
        0.35,
        "ssn|social security|taxpayer",
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTRA_RECOGNIZERS


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of PII spans (``kind``, ``start``, ``end``, ``score``), ordered by recognizer and start.

    Offsets are zero-based code points, with ``end`` exclusive. Each recognizer finds its leftmost non-overlapping
    matches and drops the invalid ones. Spans of different kinds may overlap, but a match from an extra recognizer
    is dropped if it duplicates a base span.
    """

    def find_spans(full_text: Column) -> Column:
        def apply_recognizers(rules: list[Recognizer]) -> Column:
            span_arrays = [
                when(
                    full_text.rlike(rule.clue), _find_scored_spans(full_text, rule)
                ).otherwise(empty_spans)
                for rule in rules
            ]
            return F.filter(
                concat(empty_spans, *span_arrays), lambda span: span.score >= min_score
            )

        base_spans = apply_recognizers(
            [rule for rule in recognizers if rule in BASE_RECOGNIZERS]
        )
        extra_spans = apply_recognizers(
            [rule for rule in recognizers if rule not in BASE_RECOGNIZERS]
        )
        prefilter = "[0-9@]" if set(recognizers) <= set(RECOGNIZERS) else ""
        return when(
            full_text.rlike(prefilter), _append_distinct_spans(base_spans, extra_spans)
        ).otherwise(empty_spans)

    empty_spans = array().cast(_SPANS_SCHEMA)
    return let(text, find_spans)


def detect_pii(
    docs_df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` of each document. Null or empty text has no spans."""
    spans = find_pii_spans(text_or_empty(), recognizers, min_score)
    # The explode stops Catalyst from inlining the search into every downstream reference to the column.
    return docs_df.select("doc_id", explode(array(spans)).alias("spans"))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind, such as ``<EMAIL>``. Overlapping spans share one placeholder."""

    def build_masked_text(state: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Fixed-width UTF-32 allows constant-time slicing. Prepending a BOM preserves a leading U+FEFF.
            encoded_slice = substring(state.wide, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), encoded_slice), "UTF-32")

        def join_segments(running_max_ends: Column) -> Column:
            def build_segment(span: Column, index: Column) -> Column:
                previous_end = coalesce(get(running_max_ends, index - 1), lit(0))
                placeholder = concat(lit("<"), upper(span.kind), lit(">"))
                return when(
                    span.start >= previous_end,
                    concat(slice_text(previous_end, span.start), placeholder),
                )

            tail = slice_text(
                element_at(running_max_ends, -1), shiftright(length(state.wide), 2)
            )
            return concat(array_join(transform(state.spans, build_segment), ""), tail)

        return let(prefix_scan(state.spans["end"], greatest), join_segments)

    def apply_mask(detected_spans: Column) -> Column:
        sortable_spans = transform(
            detected_spans,
            lambda span: struct(
                span.start.alias("start"),
                (-span.end).alias("longest"),
                span.end.alias("end"),
                span.kind.alias("kind"),
            ),
        )
        state = struct(
            sort_array(sortable_spans).alias("spans"),
            encode(text, "UTF-32").alias("wide"),
        )
        return when(size(detected_spans) > 0, let(state, build_masked_text)).otherwise(
            text
        )

    return let(spans, apply_mask)


def mask_pii(
    docs_df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace PII in the ``text`` column with placeholders. Null text stays null."""
    text = col("text").cast("string")
    return docs_df.withColumn(
        "text",
        mask_spans(text, find_pii_spans(text_or_empty(), recognizers, min_score)),
    )


def _find_scored_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's valid matches as scored spans, deriving offsets from cumulative match and gap lengths."""
    context_pattern = rf"(?iU)\b(?:{recognizer.context_words})\b"

    def locate_matches(parts: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            left_context = right(parts.gaps[index], lit(CONTEXT_BEFORE))
            right_context = left(parts.gaps[index + 1], lit(CONTEXT_AFTER))
            has_context_word = concat_ws("\n", left_context, right_context).rlike(
                context_pattern
            )
            score = when(
                has_context_word, min(1.0, recognizer.score + CONTEXT_BONUS)
            ).otherwise(recognizer.score)
            start = end - length(parts.matches[index])
            fields = (
                lit(recognizer.kind).alias("kind"),
                start.alias("start"),
                end.alias("end"),
                score.alias("score"),
            )
            return when(recognizer.is_valid(parts.matches[index]), struct(*fields))

        end_deltas = transform(
            parts.matches,
            lambda match, index: length(parts.gaps[index]) + length(match),
        )
        return F.filter(
            transform(prefix_scan(end_deltas, operator.add), build_span),
            lambda span: span.isNotNull(),
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return let(
        struct(matches.alias("matches"), split(text, recognizer.pattern).alias("gaps")),
        locate_matches,
    )


def _append_distinct_spans(base_spans: Column, extra_spans: Column) -> Column:
    """Append ``extra_spans`` to ``base_spans``, skipping extras with the same start and end as an earlier span."""

    def merge_spans(inputs: Column) -> Column:
        def add_sort_key(span: Column, index: Column) -> Column:
            return struct(
                array(span.start, span.end).alias("extent"),
                index.alias("at"),
                span.alias("span"),
            )

        def deduplicate(sorted_entries: Column) -> Column:
            def should_keep(entry: Column, index: Column) -> Column:
                return (entry.at < size(inputs.base)) | ~entry.extent.eqNullSafe(
                    get(sorted_entries, index - 1).extent
                )

            deduplicated = transform(
                F.filter(sorted_entries, should_keep),
                lambda entry: entry.dropFields("extent"),
            )
            return sort_array(deduplicated)["span"]

        return let(
            sort_array(transform(concat(inputs.base, inputs.extra), add_sort_key)),
            deduplicate,
        )

    return let(
        struct(base_spans.alias("base"), extra_spans.alias("extra")), merge_spans
    )
