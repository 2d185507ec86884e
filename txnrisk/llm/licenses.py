"""Rule-based license detection using sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences. Each sentence is normalized and mapped to the IDs of the known license sentences
it contains, or to ``other``. Ordered rules then match contiguous runs of those IDs. The scan uses only built-in
Spark functions and runs in a single stage with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    format_string,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from txnrisk.llm.corpus import text_or_empty
from txnrisk.llm.expressions import let
from txnrisk.llm.license_rules import (
    PREFILTER_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    SPELLING_NORMALIZATIONS,
    LICENSE_CATEGORIES,
    LicenseRule,
)

OTHER = "other"

# A sentence ends at terminal punctuation followed by whitespace, or at a line with no letters or digits.
_SENTENCE_END = r"[.!?][\"')]?\s|\n[^\p{L}\p{N}\n]*+\n"
_NOT_WORD_OR_VERSION = r"(?:[^\p{L}\p{N}.]|(?<![0-9])\.|\.(?![0-9]))++"


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    prefilter: str = PREFILTER_PATTERN,
) -> DataFrame:
    """Detect the licenses declared anywhere in each document.

    Returns ``doc_id``; ``licenses``, deduplicated and in text order, as SPDX identifiers where available; ``terms``,
    their most restrictive category in ``LICENSE_CATEGORIES``; ``sentence_ids``, all recognized sentences in order;
    and ``unmatched_ids``, those that no rule matched. If every recognized sentence is unmatched, ``terms`` is
    ``unrecognized``. If none is recognized, as for null or empty text, the arrays are empty and ``terms`` is ``none``.
    """
    text = text_or_empty()
    sequence = when(
        text.rlike(prefilter), sentence_ids(text, patterns, prefilter)
    ).otherwise(array())
    # Exploding a single-element array stops Catalyst from inlining each expression everywhere its result is used.
    sequences_df = docs.select("doc_id", explode(array(sequence)).alias("sequence"))
    rule_matches = when(
        size("sequence") > 0, _apply_rules(col("sequence"), rules)
    ).otherwise("")
    matches_df = sequences_df.select("*", explode(array(rule_matches)).alias("claimed"))

    def look_up_by_rule(values: list) -> Column:
        rule_indices = regexp_extract_all("claimed", lit(r"\[([0-9]+)\]"))
        return transform(
            rule_indices, lambda rule_index: lit(values)[rule_index.cast("int")]
        )

    unmatched_ids = regexp_extract_all("claimed", lit(f"<(?!{OTHER}>)([^>]+)>"))
    strictest_category = get(
        lit(list(LICENSE_CATEGORIES)),
        array_min(
            look_up_by_rule([LICENSE_CATEGORIES.index(rule.terms) for rule in rules])
        ),
    )
    return matches_df.select(
        "doc_id",
        array_distinct(look_up_by_rule([rule.license for rule in rules])).alias(
            "licenses"
        ),
        coalesce(
            strictest_category,
            when(size(unmatched_ids) > 0, "unrecognized"),
            lit("none"),
        ).alias("terms"),
        array_remove("sequence", OTHER).alias("sentence_ids"),
        unmatched_ids.alias("unmatched_ids"),
    )


def normalize_sentence(sentence: Column) -> Column:
    """Lowercase, strip punctuation and comment markers, collapse spaces and normalize spelling, keeping versions."""
    normalized = trim(regexp_replace(lower(sentence), _NOT_WORD_OR_VERSION, " "))
    for pattern, replacement in SPELLING_NORMALIZATIONS.items():
        normalized = regexp_replace(normalized, rf"\b(?:{pattern})\b", replacement)
    return normalized


def sentence_ids(
    text: Column,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    prefilter: str = PREFILTER_PATTERN,
) -> Column:
    """Map text to an array of sentence IDs. List numbers are skipped, and a run-on sentence can yield several IDs."""
    fallback_ids = array(lit(OTHER))

    def match_patterns(normalized: Column) -> Column:
        positions = array(
            *(regexp_instr(normalized, lit(pattern)) for pattern in patterns.values())
        )
        candidates = arrays_zip(
            positions.alias("place"), lit(list(patterns)).alias("id")
        )
        matched_ids = sort_array(
            F.filter(candidates, lambda candidate: candidate.place > 0)
        )["id"]
        return let(
            matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(fallback_ids)
        )

    def classify_sentence(sentence: Column) -> Column:
        return when(
            sentence.rlike(prefilter), let(normalize_sentence(sentence), match_patterns)
        ).otherwise(fallback_ids)

    sentences = F.filter(
        split(text, _SENTENCE_END), lambda sentence: sentence.rlike(r"\p{L}{2}")
    )
    return flatten(transform(sentences, classify_sentence))


def _apply_rules(sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    """Serialize the sequence as ``<id><id>`` and replace each run matched by the rule at index n with ``[n]``."""
    serialized = concat(lit("<"), array_join(sequence, "><"), lit(">"))
    patterns = lit([_rule_pattern(rule) for rule in rules])

    def apply_rule(acc: Column, rule_index: Column) -> Column:
        return regexp_replace(
            acc, patterns[rule_index], format_string("[%d]", rule_index)
        )

    collapsed = regexp_replace(serialized, f"(?:<{OTHER}>)++", f"<{OTHER}>")
    return aggregate(F.sequence(lit(0), lit(len(rules) - 1)), collapsed, apply_rule)


def _rule_pattern(rule: LicenseRule) -> str:
    def token_to_regex(token: str) -> str:
        alternatives = "|".join(map(re.escape, token.removesuffix("?").split("|")))
        return f"(?:<(?:{alternatives})>)" + "?" * token.endswith("?")

    return "".join(map(token_to_regex, rule.sentences.split()))
