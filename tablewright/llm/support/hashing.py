"""Vectorized 64-bit hashing of words, shingles and byte windows, deterministic across machines."""

import string

import numpy as np
import pyarrow as pa

from tablewright.llm.support.arrays import Columns, RaggedArray, positions_in_runs

WHITESPACE = b" \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_UINT64_BYTES = 8


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection that distributes 64-bit values uniformly."""
    bits = values.view(np.uint64) + _GOLDEN_GAMMA
    bits ^= bits >> 30
    bits *= _MIX_MULTIPLIER_1
    bits ^= bits >> 27
    bits *= _MIX_MULTIPLIER_2
    bits ^= bits >> 31
    return bits.view(np.int64)


def hash_rows(columns: Columns) -> np.ndarray:
    """Hash each row of the given 64-bit columns. The result depends on column order."""
    hashes = mix64(columns[0])
    for values in columns[1:]:
        hashes = mix64(hashes ^ values)
    return hashes


def encode_utf8(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def read_uint64_windows(content: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian integer, zero-padding past the end."""
    padded = np.concatenate([content, np.zeros(_UINT64_BYTES, np.uint8)])
    return np.ndarray(len(content), "<i8", padded, strides=(1,))


def hash_words(texts: RaggedArray, separators: bytes = WHITESPACE) -> RaggedArray:
    """Hash the words of each text after lowercasing A-Z. A word is a maximal run of bytes not in ``separators``."""
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    content = np.frombuffer(
        texts.values.tobytes().translate(translation_table), np.uint8
    )
    in_word = content != ord(" ")
    is_continuation = np.zeros(len(content) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    lengths = np.flatnonzero(in_word & ~is_continuation[1:]) + 1 - starts
    return RaggedArray(
        _hash_spans(read_uint64_windows(content), starts, lengths),
        np.searchsorted(starts, texts.offsets),
    )


def _hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span's first 8-byte block with the span length, then add the hash of each later block and its offset."""
    masks = np.array(
        [(1 << 8 * n_bytes) - 1 for n_bytes in range(_UINT64_BYTES + 1)], np.uint64
    ).view(np.int64)
    hashes = hash_rows(
        [content[starts] & masks[np.minimum(lengths, _UINT64_BYTES)], lengths]
    )
    long_spans = np.flatnonzero(lengths > _UINT64_BYTES)
    n_extra_blocks = (lengths[long_spans] - 1) // _UINT64_BYTES
    span_ids = np.repeat(long_spans, n_extra_blocks)
    offsets = (positions_in_runs(n_extra_blocks) + 1) * _UINT64_BYTES
    extra_blocks = (
        content[starts[span_ids] + offsets]
        & masks[np.minimum(lengths[span_ids] - offsets, _UINT64_BYTES)]
    )
    hashes[long_spans] += RaggedArray.with_sizes(
        hash_rows([extra_blocks, -offsets]), n_extra_blocks
    ).sums()
    return hashes


def shingle_sets(texts: RaggedArray, n_words: int) -> RaggedArray:
    """Return each text's distinct ``n_words``-word shingle hashes. A text with fewer words has one, or none if empty."""
    words = hash_words(texts)
    positions = words.places()
    n_remaining = np.repeat(words.sizes, words.sizes) - positions
    hashes = words.values.copy()
    for step in range(1, n_words):
        hashes *= _GOLDEN_GAMMA.view(np.int64)
        hashes[:-step] += words.values[step:] * (n_remaining[:-step] > step)
    return (
        RaggedArray(hashes, words.offsets)
        .where((n_remaining >= n_words) | (positions == 0))
        .as_sets()
    )


def hash_windows(content: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete sliding window of ``length`` bytes."""
    n_windows = max(0, len(content) - length + 1)
    blocks = read_uint64_windows(content).astype(np.uint64)
    if length < _UINT64_BYTES:
        blocks &= (1 << 8 * length) - 1
    blocks *= _MIX_MULTIPLIER_1
    blocks ^= blocks >> 32
    hashes = np.zeros(n_windows, np.uint64)
    for offset in [
        *range(0, length - _UINT64_BYTES, _UINT64_BYTES),
        max(0, length - _UINT64_BYTES),
    ]:
        hashes += blocks[offset : offset + n_windows]
        hashes *= _GOLDEN_GAMMA
    return hashes.view(np.int64)


def valid_window_mask(texts: RaggedArray, length: int) -> np.ndarray:
    """Return a mask, aligned with ``hash_windows``, of the windows that do not cross a text boundary."""
    n_valid = np.maximum(texts.sizes - length + 1, 0)
    run_lengths = np.column_stack([n_valid, texts.sizes - n_valid]).ravel()
    return np.repeat(np.tile([True, False], len(texts)), run_lengths)[
        : max(0, len(texts.values) - length + 1)
    ]
