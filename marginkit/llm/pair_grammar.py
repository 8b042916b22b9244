"""Re-Pair grammars of integer sequences, built and read with whole-array steps.

Frequent neighbouring pairs are replaced by new symbols, round after round. A
symbol from ``first_rule`` on stands for the pair that its rule names. The length
of every rule's expansion is kept, so a part of a sequence can be decoded alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A pair must be replaced this often to pay for its rule.
LEAST_USES = 4
# Rounds stop when one shortens the sequence by less than this share.
LEAST_GAIN = 0.02
# Slots in which pairs are counted (few enough for a processor's cache), and the odd
# number that spreads pairs over them.
SLOT_BITS = 17
SLOTS = 1 << SLOT_BITS
MIXER = 0x9E3779B1


@dataclass
class Grammar:
    """``symbols`` of consecutive parts, ``counts`` symbols each, over ``rules`` (left, right)."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray


def compress(ids: np.ndarray, sizes: np.ndarray, least_uses: int = LEAST_USES) -> Grammar:
    """Grammar of ``ids``, which are consecutive parts of ``sizes`` ids each; no pair joins two parts."""
    symbols = ids.astype(np.int32)
    first_rule = int(symbols.max(initial=-1)) + 1
    ends = np.zeros(len(symbols), dtype=bool)
    ends[np.cumsum(sizes)[sizes > 0] - 1] = True
    rules = [np.zeros((0, 2), dtype=np.int64)]
    known = turn = 0
    while len(symbols) > 1:
        before = len(symbols)
        places, slots = _frequent_pairs(symbols, ends, least_uses, turn)
        # Number the slots in use from 0, in order of the slots.
        number = np.zeros(SLOTS, dtype=np.int64)
        number[slots] = 1
        number = np.cumsum(number) - 1
        pairs = np.empty((int(number[-1]) + 1, 2), dtype=np.int64)
        pairs[number[slots]] = np.column_stack([symbols[places], symbols[places + 1]])
        symbols[places] = first_rule + known + number[slots]
        ends[places] = ends[places + 1]
        rules.append(pairs)
        known, turn = known + len(pairs), turn + 1
        kept = np.ones(before, dtype=bool)
        kept[places + 1] = False
        symbols, ends = symbols[kept], ends[kept]
        if before - len(symbols) <= LEAST_GAIN * before:
            break
    every = np.concatenate(rules)
    # Part borders survive as ends; an empty part holds no symbol.
    counts = np.zeros(len(sizes), dtype=np.int64)
    counts[sizes > 0] = np.diff(np.flatnonzero(ends), prepend=-1)
    return Grammar(first_rule, every, _rule_lengths(every, first_rule), symbols, counts)


def _frequent_pairs(
    symbols: np.ndarray, ends: np.ndarray, least_uses: int, turn: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs to replace in one round, and the slot that each pair has.

    Pairs are counted in hashed slots. A slot counts one of its pairs only; others
    get another slot in the next round. Where two frequent pairs overlap, the more
    frequent one wins.
    """
    left, right = symbols[:-1], symbols[1:]
    slots = left.astype(np.uint32) * np.uint32(MIXER + 2 * turn)
    slots ^= right.astype(np.uint32)
    slots *= np.uint32(MIXER)
    slots >>= np.uint32(32 - SLOT_BITS)
    # Most pairs are rare and leave here.
    many = np.bincount(slots, minlength=SLOTS) >= least_uses
    places = np.flatnonzero(many[slots] & ~ends[:-1])
    slots, left, right = slots[places], left[places], right[places]
    owner = np.zeros(SLOTS, dtype=np.int32)
    owner[slots] = places
    own = owner[slots]
    counted = (symbols[own] == left) & (symbols[own + 1] == right)
    places, slots = places[counted], slots[counted]
    uses = np.bincount(slots, minlength=SLOTS)
    # Slot numbers decide between pairs that are used equally often.
    weight = np.zeros(len(symbols) + 2, dtype=np.int64)
    here = (uses << SLOT_BITS)[slots] | slots
    weight[places + 1] = here
    best = (here > weight[places]) & (here >= weight[places + 2]) & (uses[slots] >= least_uses)
    places, slots = places[best], slots[best]
    paying = np.bincount(slots, minlength=SLOTS)[slots] >= least_uses
    return places[paying], slots[paying]


def _unfold(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """``symbols`` with every rule replaced by its pair until only ids are left."""
    while True:
        ruled = symbols >= first_rule
        if not ruled.any():
            return symbols
        width = 1 + ruled
        at = np.cumsum(width) - width
        out = np.empty(int(width.sum()), dtype=np.int64)
        out[at] = symbols
        out[at[ruled]] = rules[symbols[ruled] - first_rule, 0]
        out[at[ruled] + 1] = rules[symbols[ruled] - first_rule, 1]
        symbols = out


def _rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of ids that each rule stands for."""
    lengths = np.ones(len(rules), dtype=np.int64)
    while True:
        known = np.where(rules >= first_rule, lengths[np.maximum(rules - first_rule, 0)], 1).sum(axis=1)
        if np.array_equal(known, lengths):
            return lengths
        lengths = known


def decode(grammar: Grammar, first: int = 0, last: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the parts ``first`` to ``last`` (exclusive), and how many each part has.

    Only the symbols of these parts are expanded.
    """
    last = len(grammar.counts) if last is None else last
    begin = int(grammar.counts[:first].sum())
    counts = grammar.counts[first:last]
    symbols = grammar.symbols[begin : begin + int(counts.sum())].astype(np.int64)
    # Every rule's expansion, one after the other, then a gather over them.
    table = _unfold(grammar.first_rule + np.arange(len(grammar.rules)), grammar.rules, grammar.first_rule)
    offsets = np.concatenate([[0], np.cumsum(grammar.lengths)])
    ruled = symbols >= grammar.first_rule
    length = np.ones(len(symbols), dtype=np.int64)
    length[ruled] = grammar.lengths[symbols[ruled] - grammar.first_rule]
    stop = np.cumsum(length)
    ids = np.empty(int(length.sum()), dtype=np.int64)
    ids[(stop - length)[~ruled]] = symbols[~ruled]
    at, long = (stop - length)[ruled], length[ruled]
    within = np.arange(int(long.sum())) - np.repeat(np.cumsum(long) - long, long)
    ids[np.repeat(at, long) + within] = table[np.repeat(offsets[symbols[ruled] - grammar.first_rule], long) + within]
    ends = np.concatenate([[0], stop])[np.concatenate([[0], np.cumsum(counts)])]
    return ids, np.diff(ends)
