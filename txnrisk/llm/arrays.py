"""NumPy and Arrow helpers for processing text within a task: batch slicing, tokenization and byte-window scans."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
SCAN_BITS = 16

# Byte translation tables: identity; ASCII lowercase; and lowercase with non-alphanumeric ASCII mapped to spaces.
IDENTITY_TRANSLATION = bytes(range(256))
LOWERCASE_TRANSLATION = IDENTITY_TRANSLATION.lower()
ALPHANUMERIC_TRANSLATION = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in LOWERCASE_TRANSLATION
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_text_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into slices of up to roughly ``target_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        num_slices = -(-offsets[-1] // target_bytes)
        starts = find_run_starts(offsets[:-1] * num_slices // max(offsets[-1], 1))
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=False):
            yield batch.slice(start, end - start)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def replaced(
        self, values: np.ndarray, value_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each word to its vocabulary entry's slice of ``values``; return the result and new text offsets."""
        sizes = np.diff(value_offsets)[self.codes]
        return (
            values[ranges(value_offsets[self.codes], sizes)],
            sizes_to_offsets(sizes)[self.bounds],
        )


def split_words(
    texts: pa.Array, translation: bytes = IDENTITY_TRANSLATION
) -> TokenizedTexts:
    """Apply a byte translation table to non-null texts and split them on ASCII whitespace."""
    data, offsets = flatten_text_bytes(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(translation)),
    ]
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each word."""
    hashes = map(
        xxhash.xxh3_64_intdigest,
        words.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
    )
    return np.fromiter(hashes, np.uint64, len(words)).view(np.int64)


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine 64-bit columns into one signed 64-bit hash per row."""
    state = np.uint64(1)
    for column in columns:
        state = (state + column.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(29)
    return state.view(np.int64)


class Minimizers(NamedTuple):
    """Selected windows. The one at ``place`` is the minimizer of ``wins`` consecutive spans, starting at ``first``."""

    text: np.ndarray
    place: np.ndarray
    first: np.ndarray
    wins: np.ndarray


def find_minimizers(
    data: np.ndarray,
    offsets: np.ndarray,
    rank_fn: Callable[[np.ndarray], np.ndarray],
    window: int,
    rivals: int,
) -> Iterator[Minimizers]:
    """Find the lowest-ranked window in every span of ``rivals`` consecutive byte windows of each text.

    ``rank_fn`` returns an unsigned rank for each ``window``-byte window of its input; the low ``SCAN_BITS`` bits are
    ignored and ties go to the leftmost window. Identical spans have the same minimizer wherever they occur.
    Positions are relative to the start of ``data``. Results are yielded in one or more chunks of bounded size,
    since highly repetitive text can have a minimizer at every byte.
    """
    span_bytes = window + rivals - 1
    stride = (1 << SCAN_BITS) - span_bytes

    def clip_to_texts(
        positions: np.ndarray, run_starts: np.ndarray, run_ends: np.ndarray | int
    ) -> Minimizers:
        text_ids = np.searchsorted(offsets, positions, side="right") - 1
        run_starts, run_ends = np.maximum(run_starts, offsets[text_ids]), np.minimum(
            run_ends, offsets[text_ids + 1] - span_bytes + 1
        )
        return Minimizers(
            *(
                values[run_ends > run_starts]
                for values in (text_ids, positions, run_starts, run_ends - run_starts)
            )
        )

    positions = run_starts = np.empty(0, np.int64)
    for chunk_start in range(0, len(data) - span_bytes + 1, stride):
        keys = rank_fn(data[chunk_start : chunk_start + stride + span_bytes - 1])
        position_mask = keys.dtype.type((1 << SCAN_BITS) - 1)
        keys = keys & ~position_mask | np.arange(len(keys), dtype=keys.dtype)
        covered = 1
        while covered < rivals:
            shift = min(covered, rivals - covered)
            keys = np.minimum(keys[:-shift], keys[shift:])
            covered = covered + shift
        changes = find_run_starts(keys)
        # The last minimizer's run may continue into the next chunk, so carry it over instead of yielding it now.
        positions = np.append(
            positions[-1:],
            chunk_start + (keys[changes] & position_mask).astype(np.int64),
        )
        run_starts, changes = np.append(
            run_starts[-1:], chunk_start + changes
        ), find_run_starts(positions)
        positions, run_starts = positions[changes], run_starts[changes]
        yield clip_to_texts(positions[:-1], run_starts[:-1], run_starts[1:])
    yield clip_to_texts(positions[-1:], run_starts[-1:], len(data))
