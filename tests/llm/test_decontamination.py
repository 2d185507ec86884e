from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from tests.llm.samples import (
    as_multiset,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from txnrisk.llm import decontamination, queries
from txnrisk.session import create_local_df


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_overlap(rows, items):
    """Yield each row's id, word count, matched word positions and item ids by checking every n-gram at every offset."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    hit_positions |= set(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[words[start : start + size]]
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(matched_ids - {None})
        )


def create_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def collect_overlap(spark, rows, items, **options):
    results = decontamination.find_benchmark_overlap(
        create_documents_df(spark, rows), create_benchmark_df(spark, items), **options
    ).collect()
    assert all(row.contaminated == bool(row.hit_words) for row in results)
    return as_multiset(
        (row.doc_id, row.n_words, tuple(row.hit_words), tuple(row.item_ids))
        for row in results
    )


QUESTION = [f"w{i}" for i in range(25)]


def test_overlap_matches_brute_force_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 128)
    items = [
        (1, " ".join(QUESTION)),
        (10, " ".join(QUESTION[5:16])),
        (2, "Two words"),
        (2, "Two words"),
        (3, "école"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, "a b"),
        (6, "la " * 12),
        (7, "one two three four"),
        (8, edge_case_rows()[3][1]),
    ]
    rows = [
        (1, "Intro: " + ", ".join(QUESTION[3:18]).upper() + "!"),
        (2, " ".join(QUESTION[:9])),
        (3, " ".join(QUESTION[9:18])),
        (4, " ".join(reversed(QUESTION))),
        (5, "two-WORDS and école; one two three"),
        (6, "four " + "la " * 40),
        (7, " ".join([*QUESTION[:4], "other", *QUESTION[5:14]])),
        *edge_case_rows(),
    ]
    assert collect_overlap(spark, rows, items) == as_multiset(
        brute_force_overlap(rows, items)
    )


def test_lower_min_containment_tolerates_word_substitution(spark):
    rows = [
        (1, " ".join(["x", *QUESTION[:4], "other", *QUESTION[5:10]])),
        (2, " ".join(QUESTION[:6] + ["x"] * 9)),
    ]
    actual = collect_overlap(
        spark, rows, [(1, " ".join(QUESTION[:10]))], min_containment=0.6
    )
    assert actual == as_multiset([(1, 11, tuple(range(1, 11)), (1,)), (2, 15, (), ())])


def test_overlap_handles_repeated_ngram_shared_by_many_items(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PROBES_PER_BATCH", 700)
    rows = [(1, "x " + "la " * 5000), (2, "la " * 9)]
    items = [(item_id, f"{'la ' * 10}{item_id}") for item_id in range(300)]
    assert collect_overlap(spark, rows, items) == as_multiset(
        [(1, 5001, tuple(range(1, 5001)), tuple(range(300))), (2, 9, (), ())]
    )


def test_overlap_handles_empty_inputs(spark):
    assert collect_overlap(spark, [], [(1, "a b")]) == as_multiset([])
    assert collect_overlap(spark, [(1, "a b")], []) == as_multiset([(1, 2, (), ())])


def test_drops_only_contaminated_rows(spark):
    clean_rows = [
        (1, generate_text(1, 30)),
        (None, None),
        (None, generate_text(2, 30)),
        (3, ""),
        (3, ""),
    ]
    docs = create_documents_df(
        spark, [*clean_rows, (1, " ".join(QUESTION)), (None, " ".join(QUESTION[2:12]))]
    )
    result_df = decontamination.drop_contaminated(
        docs, create_benchmark_df(spark, [(1, " ".join(QUESTION))])
    )
    assert result_df.columns == docs.columns and as_multiset(result_df) == as_multiset(
        create_documents_df(spark, clean_rows)
    )


def test_report_matches_brute_force(spark, small_dir):
    def hash_item_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(ids),
            hash_item_ids(ids),
            bool(hit_positions),
        )
        for doc_id, n_words, hit_positions, ids in brute_force_overlap(
            rows, read_table_rows(small_dir, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected) and as_multiset(
        queries.benchmark_overlap(spark, small_dir)
    ) == as_multiset(expected)
