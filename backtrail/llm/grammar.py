"""Re-Pair compression for a shard of token ids, with random-access decoding.

Re-Pair (Larsson and Moffat, 1999) repeatedly replaces the most frequent adjacent pair with a new
symbol until no frequent pair remains. Here, each pass replaces every occurrence whose pair is more
frequent than the two overlapping it, so a few vectorized passes replace thousands of single steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A rule costs three integers to store and saves one per use.
MIN_USES = 4
_REPLACED_MARKER = -1
# Knuth's odd hash multiplier. Pseudorandom tie-breaking lets one pass replace many pairs.
_HASH_MULTIPLIER = 2654435761


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``terminals`` are token ids. Symbol ``terminals + n``
    represents the pair ``rules[n]``, which expands to ``lengths[n]`` ids."""

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)`` without expanding symbols outside the range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.terminals, np.int64), self.lengths]
        )
        left_symbols, right_symbols = np.ascontiguousarray(self.rules.T)
        token_ids = np.empty(stop - start, np.uint32)
        symbols = self.sequence
        sizes = symbol_lengths[self.sequence]
        offsets = np.cumsum(sizes) - sizes - start
        is_full_range = stop - start == sizes.sum()
        while len(symbols):
            if not is_full_range:
                in_range = (offsets < len(token_ids)) & (
                    offsets + symbol_lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            is_terminal = symbols < self.terminals
            terminal_idx = np.flatnonzero(is_terminal)
            nonterminal_idx = np.flatnonzero(~is_terminal)
            token_ids[offsets[terminal_idx]] = symbols[terminal_idx]
            rule_ids = symbols[nonterminal_idx] - self.terminals
            offsets = offsets[nonterminal_idx]
            symbols = np.concatenate([left_symbols[rule_ids], right_symbols[rule_ids]])
            offsets = np.concatenate(
                [offsets, offsets + symbol_lengths[symbols[: len(rule_ids)]]]
            )
        return token_ids


def compress(token_ids: np.ndarray) -> Grammar:
    n_terminals = int(token_ids.max(initial=0)) + 1
    sequence = token_ids.astype(np.int64)
    rules = [np.empty((0, 2), np.int64)]
    symbol_lengths = np.ones(n_terminals, np.int64)
    # Left and right positions of every pair that can still become frequent.
    left_pos = np.arange(max(len(token_ids) - 1, 0))
    right_pos = left_pos + 1
    while len(left_pos):
        n_symbols = len(symbol_lengths)
        pairs, pair_ids, counts = _unique_with_counts(
            sequence[left_pos] * n_symbols + sequence[right_pos]
        )
        overlaps_next = np.append(right_pos[:-1] == left_pos[1:], False)
        is_frequent, selected = _select_non_overlapping_pairs(
            pair_ids, counts, overlaps_next
        )

        is_rule = np.bincount(pair_ids[selected], minlength=len(pairs)) >= MIN_USES
        selected = selected[is_rule[pair_ids[selected]]]
        rules.append(np.column_stack(np.divmod(pairs[is_rule], n_symbols)))
        symbol_lengths = np.concatenate(
            [symbol_lengths, symbol_lengths[rules[-1]].sum(axis=1)]
        )
        sequence[left_pos[selected]] = (n_symbols - 1 + np.cumsum(is_rule))[
            pair_ids[selected]
        ]
        sequence[right_pos[selected]] = _REPLACED_MARKER

        overlapping = selected[overlaps_next[selected]]
        left_pos[overlapping + 1] = left_pos[overlapping]
        is_frequent[selected] = False
        active = np.flatnonzero(is_frequent)
        left_pos = left_pos[active]
        right_pos = right_pos[active]
    compressed = sequence[np.flatnonzero(sequence != _REPLACED_MARKER)]
    return Grammar(
        n_terminals, np.concatenate(rules), symbol_lengths[n_terminals:], compressed
    )


def _unique_with_counts(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``np.unique`` with inverse and counts, but 3x faster if value and index fit an int64."""
    index_bits = len(values).bit_length()
    if int(values.max()).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True, return_counts=True)
    packed = values << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    sorted_values = packed >> index_bits
    is_group_start = np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    packed &= (1 << index_bits) - 1
    inverse = np.empty(len(values), np.int32)
    inverse[packed] = np.cumsum(is_group_start, dtype=np.int32) - 1
    group_starts = np.flatnonzero(is_group_start)
    return (
        sorted_values[group_starts],
        inverse,
        np.diff(group_starts, append=len(values)),
    )


def _select_non_overlapping_pairs(
    pair_ids: np.ndarray, counts: np.ndarray, overlaps_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of frequent occurrences and the indices of those outranking both overlaps."""
    is_disjoint = ~overlaps_next[:-1]
    # In a run of identical symbols, only alternate pairs can be replaced.
    run_idx = np.flatnonzero(~is_disjoint & (pair_ids[1:] == pair_ids[:-1])) + 1
    run_start = np.maximum.accumulate(
        np.where(np.diff(run_idx, prepend=-1) > 1, run_idx, 0)
    )
    skipped = run_idx[(run_idx - run_start) % 2 == 0]
    counts = counts - np.bincount(pair_ids[skipped], minlength=len(counts))

    frequent_ids = np.flatnonzero(counts >= MIN_USES)
    rank_order = np.argsort(
        counts[frequent_ids] << 32 | frequent_ids * _HASH_MULTIPLIER % (1 << 32)
    )
    rank_by_pair = np.zeros(len(counts), np.int32)
    rank_by_pair[frequent_ids[rank_order]] = np.arange(1, len(frequent_ids) + 1)
    rank = rank_by_pair.take(pair_ids)
    is_frequent = rank > 0
    rank[skipped] = 0
    is_selected = rank > 0
    is_selected[1:] &= is_disjoint | (rank[1:] > rank[:-1])
    is_selected[:-1] &= is_disjoint | (rank[:-1] > rank[1:])
    return is_frequent, np.flatnonzero(is_selected)


def pack_bits(values: np.ndarray) -> bytes:
    """Bit-pack integers using the bit width of the largest value.

    The header holds the count (four bytes, little-endian) and the width (one byte). It is followed
    by the byte planes, least significant first, and then one bit plane per remaining bit.
    """
    values = values.ravel().astype(np.uint32)
    width = int(values.max(initial=0)).bit_length()
    aligned_width = width - width % 8
    planes = [
        (values >> shift).astype(np.uint8) for shift in range(0, aligned_width, 8)
    ]
    planes += [
        np.packbits(values & (1 << shift) != 0) for shift in range(aligned_width, width)
    ]
    return b"".join([len(values).to_bytes(4, "little"), bytes([width]), *planes])


def unpack_bits(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:4], "little")
    width = data[4]
    aligned_width = width - width % 8
    payload = np.frombuffer(data, np.uint8)[5:]
    values = np.zeros(size, np.uint32)
    for shift in range(0, aligned_width, 8):
        values |= payload[:size].astype(np.uint32) << shift
        payload = payload[size:]
    for shift in range(aligned_width, width):
        values |= np.unpackbits(payload, count=size).astype(np.uint32) << shift
        payload = payload[(size + 7) // 8 :]
    return values.astype(np.int64)
