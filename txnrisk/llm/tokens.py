"""Tokenize documents into chunks of token ids with a pretrained tokenizer."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from txnrisk.llm import arrays
from txnrisk.llm.corpus import text_or_empty
from txnrisk.session import broadcast_state

CHUNK_TOKENS = 2048
MAX_CACHED_WORDS = 2_000_000

_SLICE_BYTES = 6 << 20
_WORDS_PER_CALL = 256
_CHECKED_CHARS = 2000


class Encoder:
    """Worker-side tokenizer wrapper. If ``word_wise`` is set, each distinct word is encoded once and cached."""

    def __init__(self, tokenizer_json: str, word_wise: bool) -> None:
        self.definition = tokenizer_json
        self.word_wise = word_wise
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = pa.schema(
            [("word", pa.large_string()), ("ids", pa.list_(pa.uint32()))]
        ).empty_table()

    def __reduce__(self) -> tuple:
        return Encoder, (self.definition, self.word_wise)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        if not self.word_wise:
            encoded = [np.array(self._ids(text.as_py()), np.uint32) for text in texts]
            return np.concatenate(encoded), arrays.sizes_to_offsets(
                [len(ids) for ids in encoded]
            )
        # Validate on a short sample only, since the tokenizer uses over 100 bytes of memory per input byte.
        sample = pc.utf8_slice_codeunits(texts[0], 0, _CHECKED_CHARS).as_py()
        sample_word_ids = self._encode_words(
            [word.decode() for word in sample.encode().split()]
        )
        if sample_word_ids.values.tolist() != self._ids(sample):
            raise ValueError(
                "This tokenizer looks across white space; pass word_wise=False"
            )
        words = arrays.split_words(texts)
        word_ids = self._word_ids(words.vocabulary)
        return words.replaced(word_ids.values.to_numpy(), word_ids.offsets.to_numpy())

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        word_idx = pc.index_in(self.known["word"], words)
        cache_hits = pa.table({"place": word_idx, "ids": self.known["ids"]}).filter(
            word_idx.is_valid()
        )
        is_cache_miss = np.ones(len(words), bool)
        is_cache_miss[cache_hits["place"].to_numpy()] = False
        new_words = words.filter(is_cache_miss)
        new_ids = self._encode_words(new_words.to_pylist())
        if len(self.known) + len(new_words) <= MAX_CACHED_WORDS:
            self.known = pa.concat_tables(
                [self.known, pa.table([new_words, new_ids], self.known.schema)]
            )
        source_idx = np.empty(len(words), np.int64)
        source_idx[
            np.concatenate(
                [cache_hits["place"].to_numpy(), np.flatnonzero(is_cache_miss)]
            )
        ] = np.arange(len(words))
        return pa.concat_arrays([*cache_hits["ids"].chunks, new_ids]).take(source_idx)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids, token_counts = [], [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words[start : start + _WORDS_PER_CALL]
            (encoded,) = self.tokenizer.encode_batch(
                [word_batch], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
            token_counts.append(
                np.bincount(
                    np.array(encoded.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        return arrays.to_list_array(
            arrays.sizes_to_offsets(np.concatenate(token_counts)),
            np.concatenate([np.empty(0, np.uint32), *ids]),
        )


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    chunk_tokens: int = CHUNK_TOKENS,
    word_wise: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split into chunks of ``chunk_tokens``; the last may be shorter.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start``, ``length`` and ``ids`` (little-endian uint32 values).
    A null or empty text yields one chunk containing only the EOS token. ``tokenizer_path`` is the path to a
    ``tokenizers`` JSON file, read on the machine that launches the application. Set ``word_wise`` if the tokenizer
    drops whitespace and never merges across it: this produces the same ids several times faster.
    """
    encoder = broadcast_state(
        docs.sparkSession,
        Encoder(Path(tokenizer_path).read_text(encoding="utf-8"), word_wise),
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, _SLICE_BYTES):
            ids, text_offsets = encoder.value.encode(batch["text"])
            ids = np.insert(ids, text_offsets[1:], eos_token_id).astype(
                "<u4", copy=False
            )
            token_counts = np.diff(text_offsets) + 1
            chunk_counts = -(-token_counts // chunk_tokens)
            text_idx = arrays.offsets_to_segment_ids(
                arrays.sizes_to_offsets(chunk_counts)
            )
            chunk_idx = arrays.ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(
                token_counts[text_idx] - chunk_idx * chunk_tokens, chunk_tokens
            )
            byte_offsets = (ids.itemsize * arrays.sizes_to_offsets(lengths)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * chunk_tokens,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(),
                        len(text_idx),
                        [None, *map(pa.py_buffer, (byte_offsets, ids))],
                    ),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )
