from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    as_multiset,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from txnrisk.llm import arrays, queries, repeats
from txnrisk.llm.suffix_array import find_maximal_intervals, sort_suffixes


def brute_force_removal(rows, min_length):
    """Return each row's id, byte count, removed spans and remaining bytes after dropping all previously seen windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        removed_spans = tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        )
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id, text] = doc_id, len(data), removed_spans, kept_bytes
    return [results[row] for row in rows]


def collect_removal_results(spark, rows, *args):
    results = repeats.remove_repeats(create_documents_df(spark, rows), *args).collect()
    return as_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    )


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text("ab\x00", min_size=2, max_size=12), min_size=1, max_size=4))
def test_maximal_intervals_match_brute_force_maximal_repeats(texts):
    occurrences = defaultdict(set)
    for text_idx, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 2, len(text) + 1):
                occurrences[text[start:end]].add((text_idx, start))

    def has_distinct_neighbors(positions, shift):
        return (
            len(
                {
                    (
                        texts[i][pos + shift]
                        if 0 <= pos + shift < len(texts[i])
                        else (i, pos)
                    )
                    for i, pos in positions
                }
            )
            > 1
        )

    expected = {
        (len(substring), frozenset(positions))
        for substring, positions in occurrences.items()
        if has_distinct_neighbors(positions, -1)
        and has_distinct_neighbors(positions, len(substring))
    }
    starts = [
        (text_idx, start)
        for text_idx, text in enumerate(texts)
        for start in range(len(text) - 1)
    ]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = arrays.sizes_to_offsets([len(text) for text in texts])
    suffixes = sort_suffixes(data, offsets, *np.array(starts).T)
    intervals = find_maximal_intervals(suffixes, 2).tolist()
    assert {
        (size, frozenset(starts[i] for i in suffixes.order[first:end]))
        for size, first, end in intervals
    } == expected


def test_removal_matches_brute_force_on_edge_cases(spark):
    passage = generate_text(1, 80).replace("é", "e")
    rows = [
        (5, f"{generate_text(2, 30)} {passage} {generate_text(3, 30)}"),
        (3, f"{passage} {generate_text(4, 50)} {passage}"),
        (7, f"#{passage[:99]}#"),
        (8, f"#{passage[20:120]}#"),
        (9, passage[:60]),
        (10, passage[60:140]),
        (11, "a" * 700),
        (12, "äb" * 300 + "\x00" * 150),
        *edge_case_rows(),
    ]
    assert collect_removal_results(spark, rows) == as_multiset(
        brute_force_removal(rows, 100)
    )


@pytest.mark.parametrize("min_length", [1, 9, 130])
def test_salting_skewed_anchors_does_not_change_result(spark, monkeypatch, min_length):
    monkeypatch.setattr(repeats, "PLACES_PER_SALT", 16)
    rng = random.Random(0)
    base_words = generate_text(5, 70).split()
    rows = [
        (
            doc_id,
            " ".join(
                word if rng.random() < 0.97 else str(doc_id) for word in base_words
            ),
        )
        for doc_id in range(90)
    ]
    assert collect_removal_results(spark, rows, min_length, 40) == as_multiset(
        brute_force_removal(rows, min_length)
    )


def test_groups_contain_all_occurrences_of_each_maximal_repeat(spark):
    passage, other = (generate_text(seed, 150).replace("é", "e") for seed in (6, 7))
    texts = {
        doc_id: f"{str(doc_id) * doc_id}{passage}{doc_id}" for doc_id in range(1, 7)
    } | {8: other, 9: other}
    groups = defaultdict(list)
    for row in repeats.find_maximal_repeats(
        create_documents_df(spark, texts.items())
    ).collect():
        groups[row.group_id, row.n_occurrences, row.length].append(
            (row.doc_id, row.start, row.is_earliest)
        )
    assert {key[1:]: sorted(members) for key, members in groups.items()} == {
        (6, len(passage)): [(doc_id, doc_id, doc_id == 1) for doc_id in range(1, 7)],
        (2, len(other)): [(8, 0, True), (9, 0, False)],
    }


@pytest.mark.parametrize("min_length", [4, 100])
def test_removal_matches_brute_force_on_nearly_periodic_texts(spark, min_length):
    rng = random.Random(1)
    patterns = [
        "".join(rng.choices("abc", k=size))
        for size in (1, 1, 2, 3, 7, 30, 63, 64, 65, 120)
    ]

    def generate_periodic_segment():
        return (rng.choice(patterns) * 400)[
            rng.randrange(9) : rng.randrange(90, 400)
        ] + rng.choice(["", "x", "yz"])

    rows = [
        (doc_id, "".join(generate_periodic_segment() for _ in range(1 + doc_id % 5)))
        for doc_id in range(80)
    ]
    rows.append((80, "q" * 70_000 + "r" + "qr" * 70_000))
    assert collect_removal_results(spark, rows, min_length) == as_multiset(
        brute_force_removal(rows, min_length)
    )


def test_long_run_of_identical_bytes_yields_few_candidate_fragments(spark):
    rows = [(1, "=" * 20_000_000), (2, f"<{'=' * 100}>")]
    assert (
        repeats._find_candidate_fragments(create_documents_df(spark, rows), 100).count()
        < 1000
    )
    assert collect_removal_results(spark, rows) == as_multiset(
        [(1, 20_000_000, ((1, 20_000_000),), b"="), (2, 102, ((1, 101),), b"<>")]
    )


def test_group_includes_all_overlapping_occurrences(spark):
    groups_df = repeats.find_maximal_repeats(
        create_documents_df(spark, [(1, "-" * 130)])
    )
    assert as_multiset(
        groups_df.select("n_occurrences", "length", "start")
    ) == as_multiset((31, 100, start) for start in range(31))


def test_empty_input_returns_no_repeats(spark):
    assert collect_removal_results(spark, []) == as_multiset([])


def test_report_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, kept_bytes in brute_force_removal(
            read_table_rows(small_dir, "documents", "doc_id", "text"), 100
        )
    ]
    assert as_multiset(queries.repeat_removal(spark, small_dir)) == as_multiset(
        expected
    )
