"""A Katz backoff language model that is trained, stored and evaluated using partitioned tables.

    P(w | h) = discounted(c(h w)) / c(h)     if h w was observed
             = backoff(h) * P(w | h')        otherwise, where h' is h without its first word

    backoff(h) = (leftover_mass(h) / c(h)) / (1 - lower_order_mass(h) / c(h'))

``discounted`` is the Good-Turing discounted count. Over the words observed after ``h``, ``leftover_mass`` sums the
discounts, and ``lower_order_mass`` sums those words' discounted counts under ``h'``. Both are stored as fixed-point
integers, so each context's probabilities sum to exactly one regardless of summation order. The leftover unigram mass
is assigned to a single unknown-word class. No n-gram is pruned, and the model is never collected on one machine.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text. Words are identified
by a 62-bit hash. A null or empty text contains only the end token, and duplicate rows are counted each time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
)

from txnrisk.llm import arrays
from txnrisk.llm import ngram_tables as tables
from txnrisk.llm.corpus import (
    bucketed_table,
    compute_num_groups,
    materialize,
    text_or_empty,
    working_folder,
)
from txnrisk.llm.ngram_tables import ShardLayout
from txnrisk.session import broadcast_state, ship_package, get_min_parallelism
from txnrisk.vectors import gather

ORDER = 3
MAX_DISCOUNTED_COUNT = 5
# Fixed-point scale: discounts are multiples of 1 / COUNT_SCALE.
COUNT_SCALE = 1 << 12
# Larger counts are considered reliable, but get a small discount so unseen words have nonzero probability everywhere.
RESERVED_MASS = COUNT_SCALE // 16

BLOCK_BYTES = 6 << 20
SHARD_TOKENS = 1_000_000
REQUEST_TOKENS = 400_000
MAX_SHORT_IDS = 2_000_000

START, END = 0, 1
_HASHED_ID_FLAG = 1 << 62
# monotonically_increasing_id stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33
_HISTOGRAM_WIDTH = MAX_DISCOUNTED_COUNT + 3


class ShortIdVocabulary(NamedTuple):
    """Maps the most frequent words to small IDs; other words keep their hash. Used only to improve compression."""

    hashes: np.ndarray
    ids: np.ndarray

    @classmethod
    def by_frequency(cls, hashes: np.ndarray, counts: np.ndarray) -> ShortIdVocabulary:
        ranked_hashes = np.concatenate(
            [[START, END], hashes[np.lexsort((hashes, -counts))]]
        )
        sort_indices = np.argsort(ranked_hashes)
        return cls(ranked_hashes[sort_indices], sort_indices.astype(np.int32))

    def of(self, hashes: np.ndarray) -> np.ndarray:
        sort_indices = np.argsort(hashes)
        positions = np.empty(len(hashes), np.int64)
        positions[sort_indices] = (
            np.searchsorted(self.hashes, hashes[sort_indices], side="right") - 1
        )
        return np.where(self.hashes[positions] == hashes, self.ids[positions], hashes)


class EncodedCorpus(NamedTuple):
    """Texts tokenized once and stored in blocks for both training and scoring."""

    blocks: DataFrame
    tokens: int
    training_tokens: int


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. ``table`` holds n-gram counts and backoff terms; ``losses``, the discounts by order and count."""

    table: DataFrame
    layout: ShardLayout
    short_ids: Broadcast
    losses: np.ndarray
    tokens: int
    distinct_tokens: int
    unknown_mass: float

    def score(
        self, docs: DataFrame | EncodedCorpus, per_token: bool = False
    ) -> DataFrame:
        """Return one row per text with ``doc_id``, ``n_tokens``, ``n_known`` and two whole-text log10 probabilities.

        ``score`` comes from the Katz model and ``add_one_score`` from an add-one smoothed unigram baseline.
        A model fitted on no data treats every token as unknown and returns 0 for both. With ``per_token``,
        ``token_scores`` lists the per-token log probabilities that sum to ``score``.
        """
        corpus = docs if isinstance(docs, EncodedCorpus) else encode(docs)
        # Score in multiple passes to bound the lookups sent to a shard at once, regardless of corpus size.
        num_passes = max(
            1, math.ceil(corpus.tokens / (self.layout.shards * REQUEST_TOKENS))
        )
        pass_id = (
            shiftright("part", _ROW_BITS) + col("part") % (1 << _ROW_BITS)
        ) % num_passes
        scores = [
            materialize(
                _score_blocks(self, corpus.blocks.filter(pass_id == i), per_token)
            )
            for i in range(num_passes)
        ]
        while len(scores) > 1:
            scores = [*scores[2:], scores[0].unionByName(scores[1])]
        return scores[0]


def encode(docs: DataFrame, training: Column | None = None) -> EncodedCorpus:
    """Tokenize and store the texts. Rows where ``training`` is true form the training set (all rows by default)."""
    ship_package(docs.sparkSession)
    is_training = lit(True) if training is None else coalesce(training, lit(False))
    texts = docs.select(
        col("doc_id").cast("long"),
        is_training.alias("training"),
        text_or_empty().alias("text"),
    )
    schema = "doc_ids array<long>, training array<boolean>, words binary, codes binary, tokens long, learned long"
    with bucketed_table(
        docs.sparkSession, "part", get_min_parallelism(docs.sparkSession)
    ) as append:
        blocks = append(
            texts.mapInArrow(_encode_blocks, schema).withColumn(
                "part", monotonically_increasing_id()
            )
        )
    num_tokens, num_training_tokens = blocks.agg(
        F.sum("tokens"), F.sum("learned")
    ).first()
    return EncodedCorpus(
        blocks.drop("tokens", "learned"), num_tokens or 0, num_training_tokens or 0
    )


def fit(
    docs: DataFrame | EncodedCorpus,
    order: int = ORDER,
    max_short_ids: int = MAX_SHORT_IDS,
) -> KatzModel:
    """Count all n-grams of up to ``order`` tokens, discount the counts, and compute each context's backoff weight."""
    if order < 1:
        raise ValueError("order must be at least 1")
    corpus = docs if isinstance(docs, EncodedCorpus) else encode(docs)
    spark = corpus.blocks.sparkSession
    layout = ShardLayout.of(
        compute_num_groups(spark, corpus.training_tokens, SHARD_TOKENS)
    )
    short_ids = broadcast_state(
        spark, _build_short_id_vocabulary(corpus.blocks, layout, max_short_ids)
    )
    # Highest-order n-grams are never contexts, so need only counts. Lower orders are re-appended with backoff terms.
    is_max_order = col("part") >= (order - 1) * layout.shards
    with bucketed_table(spark, "part", layout.shards) as append, working_folder(
        spark
    ) as work_dir:
        counts = append(
            _count_ngrams(corpus.blocks, order, layout, short_ids).withColumn(
                "complete", is_max_order
            )
        )
        count_histograms = _counts_of_counts(counts, order, layout)
        discounts = np.array(
            [good_turing_discounts(histogram) for histogram in count_histograms]
        )
        contexts = _with_backoff_terms(
            counts, counts.filter(~is_max_order), discounts, layout, work_dir
        )
        table = append(
            contexts.withColumns({"tally": lit(None), "complete": lit(True)})
        ).filter("complete")
    num_tokens = corpus.training_tokens
    unknown_mass = (
        int(count_histograms[0] @ discounts[0]) / (num_tokens * COUNT_SCALE)
        if num_tokens
        else 1.0
    )
    return KatzModel(
        table,
        layout,
        short_ids,
        discounts,
        num_tokens,
        int(count_histograms[0].sum()),
        unknown_mass,
    )


def good_turing_discounts(count_histogram: np.ndarray) -> np.ndarray:
    """Return the fixed-point discount for each count r, given that ``count_histogram[r]`` n-grams occur r times.

    The last entry of both arrays covers all larger counts. Where the estimate is not a valid discount, as in tiny
    or heavily duplicated corpora, the discount falls back to ``RESERVED_MASS``, as for large counts.
    """
    discounts = np.array([0, *[RESERVED_MASS] * (len(count_histogram) - 1)])
    cutoff = MAX_DISCOUNTED_COUNT + 1
    if count_histogram[1] > cutoff * count_histogram[cutoff]:
        katz_correction = cutoff * count_histogram[cutoff] / count_histogram[1]
        for count in np.flatnonzero(count_histogram[:cutoff]):
            turing_ratio = (
                (count + 1)
                * count_histogram[count + 1]
                / (count * count_histogram[count])
            )
            ratio = (turing_ratio - katz_correction) / (1 - katz_correction)
            if 0 < ratio < 1:
                discounts[count] = np.clip(
                    round(count * (1 - ratio) * COUNT_SCALE), 1, count * COUNT_SCALE - 1
                )
    return discounts


def _get_discounts(discounts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return discounts.take(counts, mode="clip")


def _discounted_counts(discounts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return counts * COUNT_SCALE - _get_discounts(discounts, counts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with its vocabulary, most frequent word first, and its dictionary-encoded texts."""
    for batch in arrays.split_batches(batches, BLOCK_BYTES):
        words = arrays.split_words(batch["text"], arrays.LOWERCASE_TRANSLATION)
        frequency_order = np.argsort(
            -np.bincount(words.codes, minlength=len(words.vocabulary)), kind="stable"
        )
        rank = np.empty_like(frequency_order)
        rank[frequency_order] = np.arange(len(rank)) + END + 1
        hashes = (
            arrays.hash_words(words.vocabulary)[frequency_order] & (_HASHED_ID_FLAG - 1)
            | _HASHED_ID_FLAG
        )
        codes = np.insert(
            rank[words.codes],
            np.repeat(words.bounds, 2)[1:-1],
            np.tile([START, END], len(batch)),
        )
        token_counts = np.diff(words.bounds) + 1
        offsets = np.array([0, len(batch)])
        yield pa.record_batch(
            {
                "doc_ids": arrays.to_list_array(offsets, batch["doc_id"]),
                "training": arrays.to_list_array(offsets, batch["training"]),
                "words": [
                    np.concatenate([[START, END], hashes]).astype("<i8").tobytes()
                ],
                "codes": [tables.pack(codes[None], ascending=False)],
                "tokens": [token_counts.sum()],
                "learned": [
                    token_counts[batch["training"].to_numpy(zero_copy_only=False)].sum()
                ],
            }
        )


class _NgramHistories:
    """Packs the ``order`` words ending at each token of a block into one integer key that sorts by word ID.

    Histories near the beginning of a text are padded with the start token.
    """

    def __init__(
        self,
        block: dict,
        short_ids: ShortIdVocabulary,
        order: int,
        training_only: bool = False,
    ) -> None:
        ids = short_ids.of(np.frombuffer(block["words"], "<i8"))
        codes = tables.unpack(block["codes"])[0]
        if training_only:
            codes = codes[
                np.repeat(
                    block["training"],
                    np.diff(np.flatnonzero(codes == START), append=len(codes)),
                )
            ]
        self._ids, ranks = np.unique(ids, return_inverse=True)
        self._order = order
        self._bits = len(ids).bit_length()
        self._renumbered = {}
        self.is_start = codes == START
        self.keys = gather(ranks, codes)
        lagged_ranks = self.keys
        for lag in range(1, order):
            if int(self.keys.max(initial=0)).bit_length() + self._bits > 63:
                self._renumbered[lag], self.keys = np.unique(
                    self.keys, return_inverse=True
                )
            lagged_ranks = np.roll(lagged_ranks, 1)
            lagged_ranks[self.is_start] = START
            self.keys = self.keys << self._bits | lagged_ranks

    def levels(
        self, sorted_keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct n-grams in ``sorted_keys`` and their counts for each order, starting with unigrams."""
        key_starts = arrays.find_run_starts(sorted_keys)
        keys = gather(sorted_keys, key_starts)
        ngrams = np.empty((self._order, len(key_starts)), np.int64)
        for lag in reversed(range(self._order)):
            self._ids.take(keys & ((1 << self._bits) - 1), out=ngrams[lag], mode="wrap")
            keys = (
                gather(self._renumbered[lag], keys >> self._bits)
                if lag in self._renumbered
                else keys >> self._bits
            )
        is_run_start = np.arange(len(key_starts)) == 0
        for lag, word_ids in enumerate(ngrams[:-1]):
            is_run_start[1:] |= word_ids[1:] != word_ids[:-1]
            starts = np.flatnonzero(is_run_start)
            yield tables.take_columns(ngrams[: lag + 1], starts), np.diff(
                gather(key_starts, starts), append=len(sorted_keys)
            )
        yield ngrams, np.diff(key_starts, append=len(sorted_keys))


def _count_ngrams(
    blocks: DataFrame, order: int, layout: ShardLayout, short_ids: Broadcast
) -> DataFrame:
    """Count all n-grams in the training texts and store each partition's count histogram in ``tally``.

    N-grams never extend back past a start token.
    """

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            histories = _NgramHistories(
                block, short_ids.value, order, training_only=True
            )
            for ngrams, counts in histories.levels(np.sort(histories.keys)):
                valid_indices = np.flatnonzero((ngrams[:-1] != START).all(axis=0))
                entries = tables.take_columns(
                    np.vstack([ngrams, counts]), valid_indices
                )
                yield tables.to_record_batch(
                    tables.partition_entries(
                        entries, len(ngrams), layout, block["part"]
                    )
                )

    def merge_counts(key: tuple, bundles: pa.Table) -> pa.Table:
        part = key[0].as_py()
        entries = tables.sum_by_ngram(
            np.hstack(tables.unpack_all(bundles)), layout.order_of(part)
        )
        non_start_counts = entries[-1, entries[0].searchsorted(START, side="right") :]
        histogram = np.bincount(
            np.minimum(non_start_counts, _HISTOGRAM_WIDTH - 1),
            minlength=_HISTOGRAM_WIDTH,
        )
        return tables.to_arrow_table(
            [(part, part, tables.pack(entries))]
        ).append_column("tally", pa.array([histogram]))

    partial_counts = tables.shuffle_bundles(
        blocks.drop("doc_ids").mapInArrow(emit_partial_counts, tables.BUNDLE_SCHEMA),
        layout,
    )
    return partial_counts.applyInArrow(
        merge_counts, f"{tables.BUNDLE_SCHEMA}, tally array<long>"
    )


def _build_short_id_vocabulary(
    blocks: DataFrame, layout: ShardLayout, limit: int
) -> ShortIdVocabulary:
    """Build a vocabulary of at most ``limit`` words by taking the top k from each shard of the word counts."""

    def emit_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            hashes = np.frombuffer(block["words"], "<i8")
            entries = np.vstack([hashes, np.bincount(tables.unpack(block["codes"])[0])])
            yield tables.to_record_batch(
                tables.partition_entries(
                    entries[:, np.argsort(hashes)[END + 1 :]], 1, layout, block["part"]
                )
            )

    def select_top_words(key: tuple, bundles: pa.Table) -> pa.Table:
        entries = tables.sum_by_ngram(np.hstack(tables.unpack_all(bundles)), 1)
        top_indices = np.sort(
            np.argsort(-entries[1], kind="stable")[: max(1, limit // layout.shards)]
        )
        return tables.to_arrow_table(
            [(key[0].as_py(), 0, tables.pack(entries[:, top_indices]))]
        )

    word_counts = tables.shuffle_bundles(
        blocks.select("part", "words", "codes").mapInArrow(
            emit_word_counts, tables.BUNDLE_SCHEMA
        ),
        layout,
    )
    top_words = materialize(
        word_counts.applyInArrow(select_top_words, tables.BUNDLE_SCHEMA).filter(
            col("part") < limit
        )
    )
    top_entries = tables.unpack_all(top_words.toArrow())
    return ShortIdVocabulary.by_frequency(
        *np.hstack([np.empty((2, 0), np.int64), *top_entries])
    )


def _counts_of_counts(counts: DataFrame, order: int, layout: ShardLayout) -> np.ndarray:
    """Return a histogram of n-gram counts for each order. The last bin covers all larger counts."""
    partition_bins = counts.select(
        floor(col("part") / layout.shards).alias("level"), posexplode("tally")
    )
    count_histograms = np.zeros((order, _HISTOGRAM_WIDTH), np.int64)
    for level, count, num_ngrams in (
        partition_bins.groupBy("level", "pos").sum("col").collect()
    ):
        count_histograms[level, count] = num_ngrams
    return count_histograms


def _with_backoff_terms(
    counts: DataFrame,
    contexts: DataFrame,
    discounts: np.ndarray,
    layout: ShardLayout,
    work_dir: str,
) -> DataFrame:
    """Append the leftover and lower-order mass to each entry of ``contexts``, a subset of the ``counts`` partitions."""

    def get_lower_order_ngrams(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Drop each n-gram's earliest word and return the distinct results with the number of entries for each."""
        ngrams = entries[:-2]
        starts = np.flatnonzero(
            np.append(True, (ngrams[:, 1:] != ngrams[:, :-1]).any(axis=0))
        )
        return tables.take_columns(ngrams, starts), np.diff(
            starts, append=ngrams.shape[1]
        )

    def emit_lookup_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ngrams = get_lower_order_ngrams(tables.unpack(row["entries"]))[0]
            yield tables.to_record_batch(
                tables.partition_entries(ngrams, len(ngrams), layout, row["part"])
            )

    def compute_partial_terms(
        key: tuple, count_table: pa.Table, responses: pa.Table
    ) -> pa.Table:
        (entries,) = tables.unpack_all(count_table)
        ngrams, run_lengths = get_lower_order_ngrams(entries)
        lower_order_mass = _discounted_counts(
            discounts[len(ngrams) - 1],
            tables.align_responses(ngrams, responses, layout)[0],
        ).repeat(run_lengths)
        terms = np.vstack(
            [
                entries[1:-1],
                _get_discounts(discounts[len(ngrams)], entries[-1]),
                lower_order_mass,
            ]
        )
        return tables.to_arrow_table(
            tables.partition_entries(
                tables.sum_by_ngram(terms, len(ngrams)),
                len(ngrams),
                layout,
                key[0].as_py(),
            )
        )

    def merge_terms(
        key: tuple, context_table: pa.Table, partial_terms: pa.Table
    ) -> pa.Table:
        part, (entries,) = key[0].as_py(), tables.unpack_all(context_table)
        sums = np.zeros((2, entries.shape[1]), np.int64)
        if len(partial_terms):
            terms = np.hstack(tables.unpack_all(partial_terms))
            positions = tables.search_ngrams(entries[:-1], terms[:-2])
            for total, term in zip(sums, terms[-2:], strict=True):
                np.add.at(total, positions, term)
        return tables.to_arrow_table(
            [(part, part, tables.pack(np.vstack([entries, sums])))]
        )

    higher_order_counts = counts.filter(col("part") >= layout.shards)
    # The responses are small. Materializing them frees the requests before the larger backoff term shuffle starts.
    requests = higher_order_counts.mapInArrow(
        emit_lookup_requests, tables.BUNDLE_SCHEMA
    )
    responses = materialize(
        tables.look_up_ngrams(contexts, requests, layout, numbers=[1] * len(discounts)),
        work_dir,
    )
    terms = (
        higher_order_counts.groupBy("part")
        .cogroup(responses.groupBy("part"))
        .applyInArrow(compute_partial_terms, tables.BUNDLE_SCHEMA)
    )
    return (
        contexts.groupBy("part")
        .cogroup(tables.shuffle_bundles(terms, layout))
        .applyInArrow(merge_terms, tables.BUNDLE_SCHEMA)
    )


def _score_blocks(model: KatzModel, blocks: DataFrame, per_token: bool) -> DataFrame:
    """Look up each block's distinct n-grams and evaluate the backoff recursion per token, starting with unigrams."""
    layout = model.layout
    short_ids = model.short_ids
    discounts = model.losses
    unknown_mass = model.unknown_mass
    total_tokens = max(model.tokens, 1)
    add_one_total = model.tokens + model.distinct_tokens + 1

    def emit_lookup_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            histories = _NgramHistories(block, short_ids.value, len(discounts))
            for ngrams, _ in histories.levels(np.sort(histories.keys)):
                yield tables.to_record_batch(
                    tables.partition_entries(ngrams, len(ngrams), layout, block["part"])
                )

    def score_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        (block,) = block_table.to_pylist()
        histories = _NgramHistories(block, short_ids.value, len(discounts))
        sort_indices = np.argsort(histories.keys)
        inverse_indices = np.empty(len(histories.keys), np.int64)
        inverse_indices[sort_indices] = np.arange(len(sort_indices))
        levels = histories.levels(gather(histories.keys, sort_indices))

        def get_token_stats(ngrams: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
            ngram_indices = gather(
                np.arange(len(run_lengths)).repeat(run_lengths), inverse_indices
            )
            return tables.take_columns(
                tables.align_responses(ngrams, responses, layout), ngram_indices
            )

        # Index i of these arrays corresponds to token i + 1, whose context ends at token i.
        stats = get_token_stats(*next(levels))
        unigram_counts = stats[0, 1:].copy()
        lower_order_total = total_tokens
        probability = np.where(
            unigram_counts > 0,
            _discounted_counts(discounts[0], unigram_counts)
            / (total_tokens * COUNT_SCALE),
            unknown_mass,
        )
        for level, level_discounts in zip(levels, discounts[1:], strict=True):
            context_count, leftover_mass, lower_order_mass = stats[:, :-1]
            context_total = np.maximum(context_count, 1)
            backoff = (
                leftover_mass
                / context_total
                * lower_order_total
                / (lower_order_total * COUNT_SCALE - lower_order_mass)
            )
            probability *= np.where(leftover_mass > 0, backoff, 1)
            stats = get_token_stats(*level)
            lower_order_total = context_total
            counts = stats[0, 1:]
            np.divide(
                _discounted_counts(level_discounts, counts),
                context_total * COUNT_SCALE,
                out=probability,
                where=counts > 0,
            )

        doc_starts = np.flatnonzero(histories.is_start)
        is_predicted = ~histories.is_start[1:]

        def sum_by_doc(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(np.where(is_predicted, values, 0), doc_starts)

        log_probs = np.log10(probability)
        columns = {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "n_tokens": sum_by_doc(1),
            "n_known": sum_by_doc(unigram_counts > 0),
            "add_one_score": sum_by_doc(np.log10((unigram_counts + 1) / add_one_total)),
            "score": sum_by_doc(log_probs),
        }
        if per_token:
            columns["token_scores"] = arrays.to_list_array(
                arrays.sizes_to_offsets(columns["n_tokens"]), log_probs[is_predicted]
            )
        return pa.table(columns)

    requests = blocks.select("part", "words", "codes").mapInArrow(
        emit_lookup_requests, tables.BUNDLE_SCHEMA
    )
    responses = tables.look_up_ngrams(
        model.table, requests, layout, numbers=[3] * (len(discounts) - 1) + [1]
    )
    schema = (
        "doc_id long, n_tokens long, n_known long, add_one_score double, score double"
    )
    schema += ", token_scores array<double>" if per_token else ""
    return (
        blocks.groupBy("part")
        .cogroup(responses.groupBy("part"))
        .applyInArrow(score_block, schema)
    )
