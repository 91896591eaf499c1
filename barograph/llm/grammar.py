"""Re-Pair compression (Larsson and Moffat, 2000) of one shard of token ids."""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

from barograph.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    count_values,
    lengths_to_offsets,
    concat_ranges,
)

# A rule stores two symbols and a length, so it only saves space if used at least four times.
_MIN_PAIR_COUNT = 4
# Stop compressing after the first round that shortens the sequence by less than this fraction.
_MIN_GAIN = 0.01
_NO_RULE = np.iinfo(np.int32).max // 2


@dataclass(frozen=True)
class Grammar:
    """A compressed symbol sequence and the production rules that expand it.

    Terminal symbol ``s`` maps to the token id ``alphabet[s]``. Higher symbols are rules: rule ``r``
    expands to the earlier symbols ``lefts[r]`` and ``rights[r]``, and spans ``lengths[r]`` ids.
    """

    alphabet: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Build a grammar by repeatedly replacing frequent adjacent pairs with new symbols.

        Each round replaces all frequent pairs at once. When two pairs overlap, the more frequent
        one takes precedence, as it would with sequential replacement.
        """
        is_used = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_used)
        sequence = (np.cumsum(is_used) - 1).astype("<u4").take(ids)
        lengths = np.ones(len(alphabet), np.int64)
        rules = [np.empty((0, 2), "<u4")]
        while (prev_length := len(sequence)) > _MIN_PAIR_COUNT:
            sequence, pairs = _replace_pairs(sequence, first_symbol=len(lengths))
            rules.append(pairs)
            lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
            if prev_length - len(sequence) < _MIN_GAIN * prev_length:
                break
        return cls(
            alphabet, *np.concatenate(rules).T, lengths[len(alphabet) :], sequence
        )

    @classmethod
    def unpack(cls, columns: dict[str, bytes]) -> Grammar:
        """Deserialise a grammar from the output of :meth:`pack`."""
        packed = (columns[field.name] for field in fields(cls))
        return cls(
            *(
                np.frombuffer(data[1:], f"<u{data[0]}").astype(np.int64)
                for data in packed
            )
        )

    def pack(self) -> dict[str, bytes]:
        """Serialise each array as a width byte followed by little-endian unsigned integers."""
        packed = {}
        for name, values in vars(self).items():
            width = np.min_scalar_type(values.max(initial=0)).itemsize
            packed[name] = bytes([width]) + values.astype(f"<u{width}").tobytes()
        return packed

    def expand(self) -> np.ndarray:
        """Decompress all token ids, expanding each rule once and reusing the result."""
        num_terminals = len(self.alphabet)
        offsets = lengths_to_offsets(self._symbol_lengths())
        expansions = RaggedArray(np.empty(offsets[-1], "<u4"), offsets)
        expansions.values[:num_terminals] = self.alphabet
        children = np.column_stack([self.lefts, self.rights])
        max_dependency = np.maximum.accumulate(children.max(axis=1))
        start = 0
        while start < len(children):
            end = max_dependency.searchsorted(num_terminals + start)
            if end <= start:
                raise ValueError("The grammar is damaged: a rule refers to a later one")
            target = slice(offsets[num_terminals + start], offsets[num_terminals + end])
            expansions.values[target] = expansions.take(
                children[start:end].ravel()
            ).values
            start = end
        return expansions.take(self.sequence).values

    def extract(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, expanding only rules that overlap the range."""
        num_terminals = len(self.alphabet)
        lengths = self._symbol_lengths()
        symbols = self.sequence.astype(np.int64)
        base_offset = 0
        while True:
            offsets = base_offset + lengths_to_offsets(lengths[symbols])
            overlapping = np.flatnonzero((offsets[1:] > start) & (offsets[:-1] < end))
            symbols = symbols[overlapping]
            if not (is_rule := symbols >= num_terminals).any():
                return self.alphabet[symbols].astype("<u4")
            base_offset = offsets[overlapping[0]]
            rules = symbols[is_rule] - num_terminals
            symbols = np.repeat(symbols, 1 + is_rule)
            positions = concat_ranges(
                lengths_to_offsets(1 + is_rule)[:-1][is_rule], np.full(len(rules), 2)
            )
            symbols[positions] = np.column_stack(
                [self.lefts[rules], self.rights[rules]]
            ).ravel()

    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.alphabet), np.int64), self.lengths])


def _replace_pairs(
    sequence: np.ndarray, first_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement round and return the shortened sequence and each new symbol's pair."""
    adjacent_pairs = np.ndarray(len(sequence) - 1, "<u8", sequence, strides=(4,)).copy()
    pairs, counts = count_values(adjacent_pairs)
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    pairs = pairs[frequent[np.argsort(-counts[frequent], kind="stable")]]
    ranks = _lookup_pair_ranks(adjacent_pairs, pairs)

    # Pairs in a run of one symbol have equal rank, so break ties by selecting alternate positions.
    priority = 2 * ranks
    priority[1::2] += 1
    is_selected = ranks != _NO_RULE
    is_selected[1:] &= priority[1:] < priority[:-1]
    is_selected[:-1] &= priority[:-1] < priority[1:]
    positions = np.flatnonzero(is_selected)
    ranks = ranks[positions]
    meets_min_count = np.bincount(ranks, minlength=len(pairs)) >= _MIN_PAIR_COUNT
    positions = positions[meets_min_count[ranks]]
    ranks = ranks[meets_min_count[ranks]]

    sequence[positions] = (first_symbol + np.cumsum(meets_min_count) - 1)[ranks]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return sequence.compress(keep_mask), pairs[meets_min_count].view("<u4").reshape(
        -1, 2
    )


def _lookup_pair_ranks(adjacent_pairs: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Look up each adjacent pair's index in ``pairs`` using a direct-mapped hash table.

    The few pairs that collide with a more frequent pair are deferred to the next round.
    """
    bits = (16 * len(pairs) + 1).bit_length()

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        hashes = keys * GOLDEN_GAMMA
        hashes >>= np.uint64(64 - bits)
        return hashes.view(np.int64)

    table = np.full(2**bits, _NO_RULE, np.int32)
    np.minimum.at(table, hash_to_slots(pairs), np.arange(len(pairs), dtype=np.int32))
    ranks = table.take(hash_to_slots(adjacent_pairs))
    is_mismatch = (
        np.append(pairs, np.uint64(0)).take(ranks, mode="clip") != adjacent_pairs
    )
    return np.maximum(ranks, is_mismatch * np.int32(_NO_RULE))
