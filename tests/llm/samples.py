"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnrisk.session import create_local_df
from txnrisk.sources.tables import table_path

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "doc_key",
    "salt",
    "block",
    "part",
    "root",
    "mask",
    "window",
    "sequence",
    "probabilities",
    "rank",
)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate seeded random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si to vu ze br ch dé".split()
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(random.Random(word_id).choices(syllables, k=1 + word_id % 4))
        for word_id in word_ids
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts; null, extreme and duplicate ids; and a duplicate row."""
    duplicate_row = (first_id + 3, generate_text(first_id, 60))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n\x0b"),
        duplicate_row,
        duplicate_row,
        (first_id + 4, generate_text(first_id + 1, 40)),
        (first_id + 4, generate_text(first_id + 2, 40)),
        (None, generate_text(first_id + 3, 40)),
        (-(2**63), "İ ß 😀 a\x00b ÉCOLE École x\x1cy"),
        (2**62 + 1, generate_text(first_id + 4, 30_000)),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the extra columns in ``CONFLICTING_COLUMNS``."""
    df = create_local_df(spark, rows, "doc_id long, text string")
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(table_path(data_dir, name), columns=list(columns))
            .to_pydict()
            .values(),
            strict=True,
        )
    )


def as_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
