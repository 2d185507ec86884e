"""Tests for PII detection and masking. All addresses, numbers and accounts in this file are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from tests.llm.samples import (
    as_multiset,
    create_documents_df,
    edge_case_rows,
    read_table_rows,
)
from txnrisk.llm import pii, queries


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def collect_match_scores(spark, texts):
    rows = sorted(
        pii.detect_pii(create_documents_df(spark, enumerate(texts))).collect()
    )
    return [
        {
            (span.kind, texts[doc_id][span.start : span.end]): span.score
            for span in spans
        }
        for doc_id, spans in rows
    ]


def test_base_spans_match_reference_on_edge_cases_and_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "😀",
        "\n",
        "0",
        "25",
        "256",
        "007",
        "1.2",
    ]
    fragments += [
        "+49 30 1234567",
        "4111 1111 1111 1111",
        "10.0.0.1",
        "378282246310005",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(1500)
    ] + edge_case_rows()
    results = pii.detect_pii(create_documents_df(spark, rows)).collect()
    base_spans = [
        (doc_id, tuple(span[:3] for span in spans if span.kind in REFERENCE_RULES))
        for doc_id, spans in results
    ]
    assert as_multiset(base_spans) == as_multiset(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    texts = [
        "pay DE89 3704 0044 0532 0130 00 NOW or GB82WEST12345698765432, not DE89370400440532013001",
        "4111111111111111 and 4111111111111112",
        "Visa card: 4111111111111111",
        "part 123-45-6789",
        "her SSN is 123-45-6789, not ssn 000-45-6789",
        "4111111111111111 5555555555554444",
        "call 202-555-0143",
    ]
    (
        iban,
        card_without_context,
        card_with_context,
        part_number,
        ssn,
        card_list,
        phone,
    ) = collect_match_scores(spark, texts)
    assert {text for kind, text in iban if kind == "iban"} == {
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    }
    assert card_without_context == {
        ("card", "4111111111111111"): 0.65
    } and card_with_context == {("card", "4111111111111111"): 1.0}
    assert not part_number and list(ssn) == [("ssn", "123-45-6789")]
    assert list(card_list) == [
        ("listed_card", "4111111111111111"),
        ("listed_card", "5555555555554444"),
    ]
    assert list(phone) == [("plain_phone", "202-555-0143")]


def test_long_runs_and_many_matches_do_not_overflow_or_hang(spark):
    texts = [
        "1 " * 100_000,
        "7" * 200_000,
        "a" * 200_000 + "@",
        "x@y" + ".z" * 100_000,
        "é a@b.cd " * 20_000,
    ]
    masked = dict(
        pii.mask_pii(create_documents_df(spark, enumerate(texts)))
        .select("doc_id", "text")
        .collect()
    )
    assert [masked[doc_id] for doc_id in range(5)] == [
        *texts[:3],
        "<EMAIL>",
        "é <EMAIL> " * 20_000,
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    expected_by_text = {
        "\ufeff😀 a@b.co\ufeff, 10.0.0.1": "\ufeff😀 <EMAIL>\ufeff, <IP>",
        "root@10.0.0.1 then +1 (202) 555-0143.": "<EMAIL> then <PHONE>.",
    }
    docs = create_documents_df(spark, [*enumerate(expected_by_text), *edge_case_rows()])
    assert as_multiset(pii.mask_pii(docs)) == as_multiset(
        create_documents_df(
            spark, [*enumerate(expected_by_text.values()), *edge_case_rows()]
        )
    )


def test_empty_input_returns_no_spans(spark):
    assert pii.detect_pii(create_documents_df(spark, [])).count() == 0


def test_report_matches_reference_and_uses_no_python_udfs(spark, data_dir):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        return (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES),
            digest,
        )

    report_df = queries.personal_data(spark, data_dir)
    expected = [
        build_expected_row(*row)
        for row in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert as_multiset(row[:6] for row in report_df.collect()) == as_multiset(expected)
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().executedPlan().toString()
    )
