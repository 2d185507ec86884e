"""Toxicity classification with a chain of linear classifiers.

Categories are predicted sequentially. Each model uses binary bag-of-words features and the probabilities of all
previous categories. Training uses out-of-fold probabilities to avoid leakage, so a later model relies on them
only as far as they generalize to unseen text.

Features ignore word position and frequency, so a few insults are not diluted in a long text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    inline,
    lit,
    log,
    make_valid_utf8,
    min_by,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from txnrisk.llm import arrays
from txnrisk.llm.corpus import (
    document_key,
    materialize,
    text_or_empty,
    unique_column_name,
    working_folder,
)
from txnrisk.session import broadcast_state, ship_package

MAX_TRAINING_ROWS = 30_000
WORDS_PER_MODEL = 1000
FOLDS = 3
# Word prefixes of this length are additional features, so models generalize to unseen inflections.
STEM_CHARS = 4
THRESHOLD = 0.5
# Minimum G-test statistic between a word and the label for the word to be selected (p = 0.001).
MIN_ASSOCIATION = 10.83
# Number of standard errors subtracted from a word's absolute log odds ratio to get the prior std of its weight.
SHRINKAGE = 1.0

_BIAS_PRIOR_STD = 10.0
_NEWTON_STEPS = 25
_CONJUGATE_GRADIENT_STEPS = 30


class DocumentTermMatrix(NamedTuple):
    """A sparse binary document-term matrix in coordinate (COO) format."""

    texts: np.ndarray
    words: np.ndarray
    shape: tuple[int, int]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, weights[self.words], self.shape[0])

    def word_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.words, values[self.texts], self.shape[1])

    def only(self, text_mask: np.ndarray, word_mask: np.ndarray) -> DocumentTermMatrix:
        mask = text_mask[self.texts] & word_mask[self.words]
        return DocumentTermMatrix(self.texts[mask], self.words[mask], self.shape)


class LogisticModel(NamedTuple):
    """A logistic regression model. ``chain_weights`` holds the intercept, then one weight per previous category."""

    word_weights: np.ndarray
    chain_weights: np.ndarray

    def margins(
        self, term_matrix: DocumentTermMatrix, chain_probs: np.ndarray
    ) -> np.ndarray:
        return (
            term_matrix.dot(self.word_weights)
            + self.chain_weights[0]
            + chain_probs @ self.chain_weights[1:]
        )


@dataclass(frozen=True)
class ClassifierChain:
    """One fitted model per entry of ``categories``, in order, over the hashed vocabulary ``words``."""

    categories: tuple[str, ...]
    words: np.ndarray
    links: tuple[LogisticModel, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per category."""
        term_matrix = _build_document_term_matrix(texts, self.words)
        chain_probs = np.empty((len(texts), 0))
        for model in self.links:
            chain_probs = np.column_stack(
                [chain_probs, _sigmoid(model.margins(term_matrix, chain_probs))]
            )
        return chain_probs

    def score(self, docs: DataFrame, output_col: str = "probabilities") -> DataFrame:
        """Add the struct column ``output_col`` with one document-level probability per category.

        An existing column of that name is replaced. Null or empty text is scored as text with no in-vocabulary words.
        """
        broadcast_chain = broadcast_state(docs.sparkSession, self)

        @arrow_udf(
            f"struct<{', '.join(f'`{name}`: double' for name in self.categories)}>"
        )
        def predict(texts: pa.Array) -> pa.Array:
            batches = arrays.split_batches([pa.record_batch({"text": texts})])
            columns = np.vstack(
                [
                    broadcast_chain.value.probabilities(batch["text"])
                    for batch in batches
                ]
            ).T
            return pa.StructArray.from_arrays(
                list(columns), broadcast_chain.value.categories
            )

        # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
        return docs.withColumn(
            output_col, predict.asNondeterministic()(make_valid_utf8(text_or_empty()))
        )

    def drop_toxic(
        self, docs: DataFrame, categories: Sequence[str], threshold: float = THRESHOLD
    ) -> DataFrame:
        """Keep the rows of ``docs`` that score below ``threshold`` in all ``categories``, preserving the schema."""
        probs_col = unique_column_name(docs, "probabilities")
        return (
            self.score(docs, probs_col)
            .where(~any_meets_threshold(col(probs_col), categories, threshold))
            .drop(probs_col)
        )


def any_meets_threshold(
    probabilities: Column, categories: Sequence[str], threshold: float = THRESHOLD
) -> Column:
    """Return whether any of ``categories`` has a probability of at least ``threshold``."""
    return array_max(array(*(probabilities[name] for name in categories))) >= threshold


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_training_rows: int = MAX_TRAINING_ROWS,
    words_per_model: int = WORDS_PER_MODEL,
    num_folds: int = FOLDS,
) -> ClassifierChain:
    """Fit one model per category. ``labels`` has a ``doc_id`` and a binary column for each of ``categories``.

    At most ``max_training_rows`` labelled documents are sampled by ID hash. Spark counts their words and selects
    the top ``words_per_model`` features for each model; only that bounded matrix is collected and fitted on the driver.

    Labels other than 0 and 1 are treated as unknown, conflicting labels resolve to 1, and texts are deduplicated.
    A category without positive examples gets a probability near 0 for every text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with working_folder(spark) as folder:
        examples = materialize(
            _sample_training_examples(
                docs, labels, categories, max_training_rows, num_folds
            ),
            folder,
        )
        features = _select_word_features(
            examples, len(categories), words_per_model, num_folds
        ).toPandas()
        vocab = np.unique(features["word"].to_numpy(np.int64))
        rows = (
            _with_word_indices(examples, vocab)
            .toArrow()
            .sort_by("text_hash")
            .combine_chunks()
        )
    text_ids = arrays.offsets_to_segment_ids(
        arrays.sizes_to_offsets(pc.list_value_length(rows["words"]).to_numpy())
    )
    term_matrix = DocumentTermMatrix(
        text_ids,
        pc.list_flatten(rows["words"]).to_numpy().astype(np.intp),
        (len(rows), len(vocab)),
    )
    targets = pc.list_flatten(rows["labels"]).to_numpy().reshape(-1, len(categories)).T
    fold_ids = rows["fold"].to_numpy()

    def fit_category(category: int, holdout_fold: int) -> LogisticModel:
        model_features = features[
            (features["category"] == category)
            & (features["without_fold"] == holdout_fold)
        ]
        prior_std = np.zeros(len(vocab))
        prior_std[np.searchsorted(vocab, model_features["word"])] = model_features[
            "spread"
        ]
        return _fit_logistic_model(
            term_matrix,
            chain_probs,
            np.where(fold_ids == holdout_fold, -1, targets[category]),
            prior_std,
        )

    models, chain_probs = [], np.empty((len(rows), 0))
    for category in range(len(categories)):
        models.append(fit_category(category, holdout_fold=num_folds))
        if category < len(categories) - 1:
            margins = np.array(
                [
                    fit_category(category, fold).margins(term_matrix, chain_probs)
                    for fold in range(num_folds)
                ]
            )
            chain_probs = np.column_stack(
                [chain_probs, _sigmoid(margins[fold_ids, np.arange(len(rows))])]
            )
    return ClassifierChain(tuple(categories), vocab, tuple(models))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _hash_words(
    texts: pa.Array,
) -> tuple[arrays.TokenizedTexts, np.ndarray, np.ndarray]:
    """Tokenize on whitespace and return the tokens, the hashes of their words, symbol runs and stems, and the offsets."""
    tokens = arrays.split_words(texts, arrays.LOWERCASE_TRANSLATION)
    lowercased = pc.utf8_lower(tokens.vocabulary)
    has_symbols = pc.invert(pc.utf8_is_alnum(lowercased))
    padded = pc.replace_substring_regex(
        lowercased.filter(has_symbols), r"[^\pL\pN\pM]+", r" \0 "
    )
    words = arrays.split_words(pc.replace_with_mask(lowercased, has_symbols, padded))
    stems = pc.utf8_slice_codeunits(words.vocabulary, 0, STEM_CHARS).dictionary_encode()
    stem_hashes = ~arrays.hash_words(stems.dictionary)[stems.indices.to_numpy()]
    hashes = np.column_stack([arrays.hash_words(words.vocabulary), stem_hashes])
    return tokens, hashes.take(words.codes, axis=0).ravel(), 2 * words.bounds


def _build_document_term_matrix(
    texts: pa.Array, vocab: np.ndarray
) -> DocumentTermMatrix:
    tokens, hashes, offsets = _hash_words(texts)
    indices = pd.Index(vocab).get_indexer(hashes)
    word_ids, text_offsets = tokens.replaced(
        indices[indices >= 0], arrays.sizes_to_offsets(indices >= 0)[offsets]
    )
    return DocumentTermMatrix(
        *_distinct_pairs(arrays.offsets_to_segment_ids(text_offsets), word_ids),
        (len(texts), len(vocab)),
    )


def _distinct_pairs(
    text_ids: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_ids << 32 | word_ids)
    return np.divmod(pairs[arrays.find_run_starts(pairs)], 1 << 32)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limit: int,
    num_folds: int,
) -> DataFrame:
    """Return one row per distinct sampled text with its ``fold``, ``labels`` (-1 if unknown) and distinct ``words``."""
    label_cols = [col(f"`{name}`").try_cast("double") for name in categories]
    label_aggs = [
        F.max(when(label.isin(0, 1), label).otherwise(-1)).cast("int")
        for label in label_cols
    ]
    labelled = (
        labels.where(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(array(*label_aggs).alias("labels"))
    )
    sample = (
        labelled.where(array_max("labels") >= 0)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            tokens, hashes, offsets = _hash_words(batch["text"])
            codes, unique_hashes = pd.factorize(hashes)
            word_codes, text_offsets = tokens.replaced(codes, offsets)
            text_ids, word_ids = _distinct_pairs(
                arrays.offsets_to_segment_ids(text_offsets), word_codes
            )
            words = arrays.to_list_array(
                np.searchsorted(text_ids, np.arange(len(batch) + 1)),
                unique_hashes[word_ids],
            )
            yield batch.drop_columns("text").append_column("words", words)

    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    texts = texts.select(
        document_key().alias("doc_key"), "labels", make_valid_utf8("text").alias("text")
    )
    merged_labels = array(
        *(F.max(col("labels")[category]) for category in range(len(categories)))
    )
    return (
        texts.mapInArrow(
            extract_words, f"{texts.drop('text').schema.toDDL()}, words array<long>"
        )
        .groupBy("doc_key.id")
        .agg(
            min_by(
                struct("doc_key.text_hash", "labels", "words"), "doc_key.text_hash"
            ).alias("one_per_id")
        )
        .select("one_per_id.*")
        .groupBy("text_hash")
        .agg(merged_labels.alias("labels"), first("words").alias("words"))
        .withColumn("fold", pmod("text_hash", lit(num_folds)))
    )


def _select_word_features(
    examples: DataFrame, num_categories: int, limit: int, num_folds: int
) -> DataFrame:
    """Select each model's word features, excluding its holdout fold, and compute the prior std of their weights."""
    model_keys = [
        (category, fold)
        for category in range(num_categories)
        for fold in range(num_folds + 1)
    ]
    counts = {
        (category, fold, label): count_if(
            (col("labels")[category] == label) & (col("fold") != fold)
        )
        for category, fold in model_keys
        for label in (0, 1)
    }
    totals = dict(zip(counts, examples.agg(*counts.values()).first(), strict=True))
    contingency_tables = [
        struct(
            lit(category).alias("category"),
            lit(fold).alias("without_fold"),
            counts[category, fold, 1].alias("in_positives"),
            counts[category, fold, 0].alias("in_negatives"),
            lit(totals[category, fold, 1]).alias("positives"),
            lit(totals[category, fold, 0]).alias("negatives"),
        )
        for category, fold in model_keys
    ]
    true_pos, false_pos, positives, negatives = map(
        col, ("in_positives", "in_negatives", "positives", "negatives")
    )

    def entropy(*sizes: Column) -> Column:
        return sum(
            when(size > 0, size * log(sum(sizes) / size)).otherwise(0.0)
            for size in sizes
        )

    g_statistic = 2 * (
        entropy(positives, negatives)
        - entropy(true_pos, false_pos)
        - entropy(positives - true_pos, negatives - false_pos)
    )
    log_odds_ratio = log(
        (true_pos + 0.5)
        / (positives - true_pos + 0.5)
        * (negatives - false_pos + 0.5)
        / (false_pos + 0.5)
    )
    prior_std = F.abs(log_odds_ratio) - SHRINKAGE * sqrt(
        1 / (true_pos + 0.5) + 1 / (false_pos + 0.5)
    )
    rank = row_number().over(
        Window.partitionBy("category", "without_fold").orderBy(
            desc("association"), "word"
        )
    )
    return (
        examples.select("labels", "fold", explode("words").alias("word"))
        .groupBy("word")
        .agg(array(*contingency_tables).alias("tables"), count("*").alias("texts"))
        .where(col("texts") > 1)
        .select("word", inline("tables"))
        .select(
            "category",
            "without_fold",
            "word",
            g_statistic.alias("association"),
            prior_std.alias("spread"),
        )
        .where((col("association") >= MIN_ASSOCIATION) & (col("spread") > 0))
        .withColumn("place", rank)
        .where(col("place") <= limit)
    )


def _with_word_indices(examples: DataFrame, vocab: np.ndarray) -> DataFrame:
    """Replace word hashes with their indices in ``vocab``, dropping out-of-vocabulary words."""

    @arrow_udf("array<int>")
    def encode_words(hash_lists: pa.Array) -> pa.Array:
        indices = (
            pd.Index(vocab)
            .get_indexer(hash_lists.flatten().to_numpy())
            .astype(np.int32)
        )
        offsets = arrays.sizes_to_offsets(indices >= 0)[
            arrays.sizes_to_offsets(hash_lists.value_lengths().to_numpy())
        ]
        return arrays.to_list_array(offsets, indices[indices >= 0])

    return examples.withColumn("words", sort_array(encode_words("words")))


def _fit_logistic_model(
    term_matrix: DocumentTermMatrix,
    chain_probs: np.ndarray,
    target: np.ndarray,
    prior_std: np.ndarray,
) -> LogisticModel:
    """Fit logistic regression on the labelled rows, with a Gaussian prior of scale ``prior_std`` on each word weight.

    Uses Newton's method with conjugate gradients (Newton-CG) on weights scaled by their prior standard deviation.
    """
    is_labelled = target >= 0
    is_positive = target == 1
    num_positives = int(is_positive.sum())
    num_negatives = int((is_labelled & ~is_positive).sum())
    if not num_positives or not num_negatives:
        intercept = _BIAS_PRIOR_STD if num_positives else -_BIAS_PRIOR_STD
        return LogisticModel(
            np.zeros(len(prior_std)),
            np.array([intercept, *np.zeros(chain_probs.shape[1])]),
        )
    term_matrix, sample_weight = term_matrix.only(
        is_labelled, prior_std > 0
    ), is_labelled.astype(float)
    scale = np.concatenate(
        [prior_std, np.full(1 + chain_probs.shape[1], _BIAS_PRIOR_STD)]
    )

    def to_model(params: np.ndarray) -> LogisticModel:
        return LogisticModel(*np.split(params * scale, [len(prior_std)]))

    def transpose_dot(values: np.ndarray) -> np.ndarray:
        return scale * np.concatenate(
            [term_matrix.word_sums(values), [values.sum()], values @ chain_probs]
        )

    def compute_loss(params: np.ndarray) -> float:
        margins = to_model(params).margins(term_matrix, chain_probs)
        return (
            sample_weight @ (np.logaddexp(0, margins) - is_positive * margins)
            + params @ params / 2
        )

    params = np.zeros(len(scale))
    for _ in range(_NEWTON_STEPS):
        probability = _sigmoid(to_model(params).margins(term_matrix, chain_probs))
        gradient = transpose_dot(sample_weight * (probability - is_positive)) + params
        curvature = sample_weight * probability * (1 - probability)
        step = _solve(
            lambda vector, weights=curvature: transpose_dot(
                weights * to_model(vector).margins(term_matrix, chain_probs)
            )
            + vector,
            scale * transpose_dot(curvature) + 1,
            -gradient,
        )
        current_loss = compute_loss(params)
        if -gradient @ step <= 1e-4 * current_loss:
            break
        while compute_loss(params + step) > current_loss:
            step /= 2
        params += step
    return to_model(params)


def _solve(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system using conjugate gradients with a diagonal (Jacobi) preconditioner."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        if sq_norm <= 1e-2 * initial_sq_norm:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution
