"""Exact-size stratified splits and samples that do not shuffle the rows.

Rows are ordered by a seeded hash of their key. To select exactly k rows of a class, find that
class's k-th smallest hash and use it as a cutoff. The cutoff is found by radix selection: hashes
are counted by progressively longer prefixes, so only small histograms are collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, shiftright, struct, when

from txnrisk.columns import (
    FEATURES_COLUMN,
    KEY_COLUMN,
    LABEL_COLUMN,
    PROCESSED_COLUMNS,
    SPLIT_COLUMN,
)
from txnrisk.functions.features import is_complete, is_labelled, assemble_vector
from txnrisk.functions.numbers import DEFAULT_SEED, seeded_hash
from txnrisk.operators.rows import (
    filter_invalid_transactions,
    filter_valid_transactions,
)
from txnrisk.operators.scaling import Scaler
from txnrisk.session import materialize, spread

HOLDOUT_SHARE = 0.2

_FIRST_PREFIX_BITS = 8
_FURTHER_PREFIX_BITS = 16


class ClassCounts(NamedTuple):
    """Per-class row counts, indexable by label."""

    non_frauds: int
    frauds: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassCounts:
        """Count the rows of each class in ``df``."""
        return cls(
            *df.agg(
                count_if(col(LABEL_COLUMN) == 0), count_if(col(LABEL_COLUMN) == 1)
            ).first()
        )

    @property
    def total(self) -> int:
        """The total row count across both classes."""
        return self.non_frauds + self.frauds

    @property
    def minority(self) -> int:
        """The label of the minority class; fraud on a tie."""
        return int(self.frauds <= self.non_frauds)

    def part(self, sample_size: int) -> ClassCounts:
        """Return the class counts of a stratified sample, rounding the fraud count to the nearest integer."""
        fraud_count = (
            (2 * sample_size * self.frauds + self.total) // (2 * self.total)
            if sample_size
            else 0
        )
        return ClassCounts(sample_size - fraud_count, fraud_count)

    def holdout(self, fraction: float) -> ClassCounts:
        """Return the class counts of a stratified holdout with ``fraction`` of the rows, rounding its size up."""
        return self.part(math.ceil(self.total * Fraction(str(fraction))))

    def without(self, other: ClassCounts) -> ClassCounts:
        """Subtract ``other`` from these counts, per class."""
        return ClassCounts(
            self.non_frauds - other.non_frauds, self.frauds - other.frauds
        )


class _PrefixSearch(NamedTuple):
    """Search state: the target hash is at ``rank`` among the ``rows`` hashes of a class that start with ``prefix``."""

    label: int
    prefix: int
    rank: int
    rows: int


def _locate_rank(
    label: int, rank: int, histogram: list[tuple[int, int]]
) -> _PrefixSearch:
    for prefix, row_count in sorted(histogram):
        if rank <= row_count:
            return _PrefixSearch(label, prefix, rank, row_count)
        rank -= row_count
    raise ValueError(f"Class {label} has fewer rows than were asked for")


class StratifiedRandomOrder:
    """A seeded pseudo-random ordering of the rows within each class. Row keys must be unique."""

    def __init__(self, df: DataFrame, seed: int, purpose: str) -> None:
        self._rows = df
        self._lot = seeded_hash(seed, purpose, KEY_COLUMN)
        self._coarse = self._histogram(df, 64 - _FIRST_PREFIX_BITS)
        self.counts = ClassCounts(
            *(sum(count for _, count in self._coarse[label]) for label in (0, 1))
        )

    def _histogram(
        self, df: DataFrame, shift_bits: int
    ) -> dict[int, list[tuple[int, int]]]:
        buckets = (
            df.groupBy(LABEL_COLUMN, shiftright(self._lot, shift_bits))
            .count()
            .collect()
        )
        return {
            label: [
                (prefix, count)
                for bucket_label, prefix, count in buckets
                if bucket_label == label
            ]
            for label in (0, 1)
        }

    def _lots_at(self, target_ranks: list[tuple[int, int]]) -> list[int]:
        """Return the hash at each ``(label, rank)``. Ranks are 1-based."""
        searches = [
            _locate_rank(label, rank, self._coarse[label])
            for label, rank in target_ranks
        ]
        remaining_bits = 64 - _FIRST_PREFIX_BITS
        while searches and remaining_bits:
            can_collect_all = (
                max(search.rows for search in searches) <= 1 << _FURTHER_PREFIX_BITS
            )
            step_bits = (
                remaining_bits
                if can_collect_all
                else min(remaining_bits, _FURTHER_PREFIX_BITS)
            )
            is_candidate = lit(False)
            for search in searches:
                is_candidate |= (col(LABEL_COLUMN) == search.label) & (
                    shiftright(self._lot, remaining_bits) == search.prefix
                )
            remaining_bits -= step_bits
            histograms = self._histogram(
                self._rows.filter(is_candidate), remaining_bits
            )
            searches = [
                _locate_rank(
                    label,
                    rank,
                    [
                        bucket
                        for bucket in histograms[label]
                        if bucket[0] >> step_bits == prefix
                    ],
                )
                for label, prefix, rank, _ in searches
            ]
        return [search.prefix for search in searches]

    def winners(self, *quotas: ClassCounts) -> list[Column]:
        """Return one predicate per quota that selects exactly the first k rows of each class, for its count k."""
        target_ranks = sorted(
            {
                (label, rank)
                for quota in quotas
                for label, rank in enumerate(quota)
                if rank
            }
        )
        hash_cutoffs = dict(zip(target_ranks, self._lots_at(target_ranks), strict=True))

        def build_predicate(quota: ClassCounts) -> Column:
            non_fraud_cutoff, fraud_cutoff = (
                lit(hash_cutoffs.get(key)).cast("bigint") for key in enumerate(quota)
            )
            return (
                self._lot
                <= when(col(LABEL_COLUMN) == 1, fraud_cutoff).otherwise(
                    non_fraud_cutoff
                )
            ).eqNullSafe(True)

        return list(map(build_predicate, quotas))


def build_split_column(
    df: DataFrame,
    seed: int = DEFAULT_SEED,
    test_fraction: float = HOLDOUT_SHARE,
    valid_fraction: float = HOLDOUT_SHARE,
) -> Column:
    """Assign each row to a split by key and label. ``valid_fraction`` applies to the rows left after the test split."""
    if not (0 <= test_fraction <= 1 and 0 <= valid_fraction <= 1):
        raise ValueError("Split shares must lie between 0 and 1")
    random_order = StratifiedRandomOrder(df, seed, "split")
    test_counts = random_order.counts.holdout(test_fraction)
    remaining_counts = random_order.counts.without(test_counts)
    train_counts = remaining_counts.without(remaining_counts.holdout(valid_fraction))
    is_test, is_holdout = random_order.winners(
        test_counts, random_order.counts.without(train_counts)
    )
    return when(is_test, "test").when(is_holdout, "valid").otherwise("train")


def stratified_split(
    df: DataFrame,
    seed: int = DEFAULT_SEED,
    test_fraction: float = HOLDOUT_SHARE,
    valid_fraction: float = HOLDOUT_SHARE,
) -> DataFrame:
    """Add ``split_name`` using ``build_split_column``."""
    return df.withColumn(
        SPLIT_COLUMN, build_split_column(df, seed, test_fraction, valid_fraction)
    )


@dataclass(frozen=True)
class Splits:
    """A table of key, processed columns, label and split name, with the scaler fitted on the train split."""

    table: DataFrame
    scaler: Scaler

    @property
    def rows(self) -> DataFrame:
        """The rows of all splits, with their features assembled into a vector."""
        return self.table.select(
            KEY_COLUMN,
            SPLIT_COLUMN,
            LABEL_COLUMN,
            assemble_vector(PROCESSED_COLUMNS).alias(FEATURES_COLUMN),
        )

    def part(self, split_name: str) -> DataFrame:
        """Return the rows of one split."""
        return self.rows.filter(col(SPLIT_COLUMN) == split_name)


class ValidationScan:
    """Validates raw transactions in one scan, keeping the columns for splitting and scaling, and invalid rows in full."""

    def __init__(self, transactions_df: DataFrame) -> None:
        invalid_row = when(
            ~(is_complete() & is_labelled()).eqNullSafe(True), struct("*")
        )
        self._rows = materialize(
            transactions_df.select(
                KEY_COLUMN,
                LABEL_COLUMN,
                "time_s",
                "amount",
                invalid_row.alias("unusable"),
            )
        )

    def set_aside(self) -> DataFrame:
        """Return the transactions that are invalid for training, with the rejection ``reason``."""
        return filter_invalid_transactions(
            self._rows.filter(col("unusable").isNotNull()).select("unusable.*")
        )

    def splits(
        self, valid_transactions_df: DataFrame, seed: int = DEFAULT_SEED
    ) -> Splits:
        """Split the valid transactions 64/16/20 and standardise them, without evaluating ``valid_transactions_df``."""
        projected_df = self._rows.filter(col("unusable").isNull())
        split_col = build_split_column(projected_df, seed)
        scaler = Scaler.fit(projected_df.filter(split_col == "train"))
        return Splits(
            valid_transactions_df.select(
                KEY_COLUMN,
                *scaler.processed_columns(),
                LABEL_COLUMN,
                split_col.alias(SPLIT_COLUMN),
            ),
            scaler,
        )


def split_and_scale(transactions_df: DataFrame, seed: int = DEFAULT_SEED) -> Splits:
    """Split the valid transactions 64/16/20 and standardise all splits with a scaler fitted on the train split."""
    valid_transactions_df = spread(
        filter_valid_transactions(transactions_df), reused=True
    )
    return ValidationScan(valid_transactions_df).splits(valid_transactions_df, seed)
