"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barograph.llm.arrays import RaggedArray
from barograph.llm.texts import SPACE, to_utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Cache size limit: enough for nearly half a million fragments, including their offsets.
_REMEMBERED_BYTES = 8 * 2**20

# Byte-level BPE maps printable bytes to themselves, and the rest to U+0100, U+0101 and so on.
_SUBSTITUTE_CODE_POINTS = count(0x100)
_BYTE_TO_UNICODE = "".join(
    chr(
        byte
        if byte != SPACE and chr(byte).isprintable()
        else next(_SUBSTITUTE_CODE_POINTS)
    )
    for byte in range(256)
)
# Matches a single Latin or Cyrillic word in UTF-8, which the pre-tokenizer would not split.
_SINGLE_WORD_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7]|[\xc4-\xc8\xd0\xd1].)++"
)

_OTHER, _LETTER, _STOP, _MAYBE_SPACE = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[[byte for byte in range(0x80) if chr(byte).isalpha()]] = _LETTER
_BYTE_CLASSES[list(b".,;:!?")] = _STOP
# ASCII control characters and space, plus the UTF-8 lead bytes of all other whitespace.
_BYTE_CLASSES[[*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_SPACE


class TextEncoder:
    """Caching encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across certain word boundaries. Texts are split there, and only
    fragments missing from this worker's cache are tokenized. Texts are not split if they contain
    a special token or if the tokenizer is of any other type.
    """

    def __init__(self, vocabulary_path: str | None = None) -> None:
        """Load ``vocabulary_path``, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
        path = Path(
            vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._definition = path.read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._special_tokens = [token["content"] for token in config["added_tokens"]]
        self._splits_at_words = _splits_at_words(config)
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids of each text, followed by ``end_id``."""
        content = to_utf8_bytes(texts)
        split_offsets = self._cuts(texts, content)
        fragments = (
            RaggedArray(content.values, split_offsets).to_binary().dictionary_encode()
        )
        ids = self._ids_of(fragments.dictionary).take(
            fragments.indices.to_numpy().astype(np.intp)
        )
        ids_by_text = RaggedArray(
            ids.values, ids.offsets[split_offsets.searchsorted(content.offsets)]
        )
        return ids_by_text.ended_with(end_id)

    def _cuts(self, texts: pa.Array, content: RaggedArray) -> np.ndarray:
        is_boundary = np.zeros(len(content.values) + 1, bool)
        if self._splits_at_words:
            data = content.values
            classes = _BYTE_CLASSES.take(content.values)
            before_word = classes[1:] != _MAYBE_SPACE
            line_end = (data[:-1] == ord("\n")) & before_word
            is_boundary[:-2] = (data[:-1] == SPACE) & before_word | line_end
            is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (
                classes[1:] == _STOP
            ) | line_end
            # Trailing whitespace never precedes a word, even if the next text starts with one.
            is_boundary[content.offsets[content.offsets > 0] - 1] = False
            for token in self._special_tokens:
                contains_token = pc.match_substring_regex(texts, rf"\Q{token}\E")
                for row in pc.indices_nonzero(contains_token).to_pylist():
                    is_boundary[content.offsets[row] : content.offsets[row + 1]] = False
        is_boundary[content.offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, fragments: pa.Array) -> RaggedArray:
        """Return the token ids of distinct fragments, caching them for later batches."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        fragment_indices = (
            pc.index_in(self._known, value_set=fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[fragment_indices >= 0]] = np.flatnonzero(
            fragment_indices >= 0
        )
        cache_misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known_ids = self._known_ids.extended(self._tokenize(cache_misses))
        self._known = pa.concat_arrays([self._known, cache_misses])
        return self._known_ids.take(cache_indices)

    def _tokenize(self, fragments: pa.Array) -> RaggedArray:
        tokenize_word = self._tokenizer.model.tokenize
        ids, offsets = array("I"), [0]
        for fragment in fragments.to_numpy(zero_copy_only=False):
            if self._splits_at_words and _SINGLE_WORD_PATTERN.fullmatch(fragment):
                mapped_word, _ = codecs.charmap_decode(
                    fragment, "strict", _BYTE_TO_UNICODE
                )
                ids.fromlist([token.id for token in tokenize_word(mapped_word)])
            else:
                encoding = self._tokenizer.encode(
                    fragment.decode(), add_special_tokens=False
                )
                ids.fromlist(encoding.ids)
            offsets.append(len(ids))
        return RaggedArray(np.array(ids, ID_TYPE), np.array(offsets))

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._known_ids = RaggedArray(np.empty(0, ID_TYPE), np.zeros(1, np.int64))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _splits_at_words(config: dict) -> bool:
    """Return whether the standard byte-level BPE split pattern is applied to unmodified text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )
