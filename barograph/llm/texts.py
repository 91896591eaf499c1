"""Vectorised byte, word and n-gram extraction for text batches. Words are hashed to 64 bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barograph.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64, concat_ranges

SPACE = 0x20

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in range(256)],
    np.uint8,
)
# UTF-8 lead byte and length of the punctuation and symbol blocks U+0080-00BF and U+2000-2FFF.
_SYMBOL_BLOCKS = ((0xC2, 2), (0xE2, 3))


def to_utf8_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> RaggedArray:
    """Return the UTF-8 bytes of each text, with prefix ``before`` and suffix ``after``."""
    before, after, empty = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    content = texts.cast(pa.large_binary()).fill_null(empty)
    padded = pc.binary_join_element_wise(before, content, after, empty)
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(padded) + 1)
    return RaggedArray(np.frombuffer(data, np.uint8, offsets[-1]), offsets)


def to_normalised_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b" "
) -> RaggedArray:
    """Like ``to_utf8_bytes``, but fold case and replace punctuation with spaces."""
    folded = to_utf8_bytes(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), before, after
    )
    data = _PUNCTUATION_TO_SPACE.take(folded.values)
    for lead_byte, length in _SYMBOL_BLOCKS:
        data[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = SPACE
    return RaggedArray(data, folded.offsets)


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def find_word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words delimited by ASCII whitespace."""
    in_word = (data != SPACE) & (data - np.uint8(0x09) > 0x0D - 0x09)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def hash_words(texts: RaggedArray) -> RaggedArray:
    """Hash each word in a batch of byte strings. Every text must end in whitespace."""
    starts, ends = find_word_bounds(texts.values)
    lengths = ends - starts
    windows = byte_windows(texts.values)
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    chunk_starts = RaggedArray.of_lengths(
        8 * concat_ranges(1, extra_chunks), extra_chunks
    )
    word_indices = np.repeat(long_words, extra_chunks)
    chunks = windows[starts[word_indices] + chunk_starts.values]
    chunks &= _LOW_BYTE_MASKS[
        np.minimum(lengths[word_indices] - chunk_starts.values, 8)
    ]
    hashes[long_words] += chunk_starts.sums(
        mix64(mix64(chunks) + chunk_starts.values.view(np.uint64)), np.uint64
    )
    return RaggedArray(mix64(hashes), np.searchsorted(starts, texts.offsets))


def tokenize_whitespace(texts: pa.Array) -> RaggedArray:
    """Split on ASCII whitespace and hash each token. The only normalisation is lower-casing A-Z."""
    return hash_words(to_utf8_bytes(pc.ascii_lower(texts), after=b" "))


def tokenize_alphanumeric(texts: pa.Array) -> RaggedArray:
    """Split into case-folded alphanumeric tokens and hash each token."""
    return hash_words(to_normalised_bytes(texts))


def word_ngrams(
    words: RaggedArray, ngram_size: int, pad_short: bool = False
) -> RaggedArray:
    """Return a signed hash per n-gram. ``pad_short`` pads short, non-empty texts to one n-gram."""
    counts = np.maximum(words.lengths - ngram_size + 1, (words.lengths > 0) & pad_short)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], ngram_size), 0)
    hashes = np.zeros(max(len(padded) - ngram_size, 0), np.uint64)
    for offset in range(ngram_size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    starts = words.offsets[:-1] + ngram_size * np.arange(len(words))
    return RaggedArray.of_lengths(
        mix64(hashes[concat_ranges(starts, counts)]).view(np.int64), counts
    )
