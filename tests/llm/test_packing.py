from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    as_multiset,
    create_documents_df,
    edge_case_rows,
    read_table_rows,
)
from txnrisk.llm import packing, queries
from txnrisk.llm.tokens import tokenize_into_chunks
from txnrisk.session import create_local_df


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, path):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_idx, start in enumerate(range(0, len(ids), 2048)):
            yield doc_id, chunk_idx, start, len(ids[start : start + 2048]), ids[
                start : start + 2048
            ].tobytes()


def sequence_sizes(rows):
    """Yield the token count of each sequence, asserting that its chunks are contiguous."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in map(sorted, sequences.values()):
        *offsets, size = accumulate((length for _, length in chunks), initial=0)
        assert [offset for offset, _ in chunks] == offsets
        yield size


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=25))
def test_plan_minimizes_slack_in_each_sequence(lengths):
    remaining = Counter(lengths)
    for combination, n_sequences in packing.minimum_slack_plan(Counter(lengths), 40):
        for _ in range(n_sequences):
            *others, longest = sorted(remaining.elements())
            subset_sums = {longest}
            for length in others:
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 40
                }
            assert (
                combination <= remaining
                and longest in combination
                and sum(combination.elements()) == max(subset_sums)
            )
            remaining -= combination
    assert not remaining


def test_pack_beats_first_fit_decreasing_and_handles_skewed_lengths(spark):
    rows = [(length, "own", 7) for length in [5, 4, 3, 3, 3, 2] + [10] * 300] + [
        (None, "own", 7),
        (11, "own", 7),
    ]
    packed = packing.pack(
        create_local_df(spark, rows, "length int, salt string, offset long"),
        capacity=10,
    ).collect()
    assert as_multiset((row.length, row.salt) for row in packed) == as_multiset(
        row[:2] for row in rows
    )
    assert {row.length for row in packed if row.sequence_id is None} == {None, 11}
    assert (
        list(sequence_sizes(row for row in packed if row.sequence_id is not None))
        == [10] * 302
    )


@pytest.mark.parametrize(
    ("name", "word_wise"),
    [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_chunks_match_full_text_tokenization(spark, name, word_wise):
    rows = [
        (1, "It's <|endoftext|> é ́x ΟΔΟΣ 12.5% ok"),
        (2, "a " * 2047),
        (3, "a " * 2048),
        *edge_case_rows(),
    ]
    chunks = tokenize_into_chunks(
        create_documents_df(spark, rows), tokenizer_path(name), 0, word_wise=word_wise
    ).collect()
    assert as_multiset((*row[:4], bytes(row.ids)) for row in chunks) == as_multiset(
        reference_chunks(rows, tokenizer_path(name))
    )


def test_word_wise_mode_rejects_whitespace_sensitive_tokenizer(spark):
    chunks_df = tokenize_into_chunks(
        create_documents_df(spark, [(1, "two words")]),
        tokenizer_path("byte_bpe_50k.json"),
        0,
        word_wise=True,
    )
    with pytest.raises(Exception, match="looks across white space"):
        chunks_df.collect()


def test_empty_input_returns_no_sequences(spark):
    assert queries.pack_documents(create_documents_df(spark, [])).count() == 0


def test_report_packs_all_chunks_with_near_optimal_sequence_count(spark, small_dir):
    rows = queries.packed_sequences(spark, small_dir).collect()
    expected = reference_chunks(
        read_table_rows(small_dir, "documents", "doc_id", "text"), tokenizer_path()
    )
    assert as_multiset(row[:5] for row in rows) == as_multiset(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    sizes = list(sequence_sizes(rows))
    assert max(sizes) <= 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 1
