"""A run-length grammar of a sequence that tells how far the sequence repeats itself from two places on.

Recompression shortens the sequence in levels. One level turns every block of equal symbols into one
symbol, the next turns pairs of neighbours into one, where the first is of one half of the symbols and
the second of the other half. Which symbols a level joins depends on these symbols alone, so equal
stretches are shortened alike, except for a few symbols at their ends. Two places are therefore
compared in a few steps on each level: up while the stretches agree, then down to the first difference.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tabwright.llm.words import mix

#: Length at which no further level is built.
TOP = 16


@dataclass
class Level:
    """A level's symbols, and how the next one groups them: ``first`` child and end of each group."""

    symbols: np.ndarray
    blocks: bool = False
    up: np.ndarray | None = None
    first: np.ndarray | None = None

    def mirrored(self) -> Level:
        if self.up is None:
            return Level(self.symbols[::-1])
        groups = len(self.first) - 1
        return Level(self.symbols[::-1], self.blocks, (groups - 1) - self.up[::-1], len(self.symbols) - self.first[::-1])

    def step(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols at two equal places agree at least: the rest of the shorter block, or one."""
        if not self.blocks:
            return np.ones(len(a), np.int64)
        return np.minimum(self.first[self.up[a] + 1] - a, self.first[self.up[b] + 1] - b)


def _grouped(level: Level, begins: np.ndarray) -> None:
    level.up = (np.cumsum(begins) - 1).astype(np.int32)
    level.first = np.append(np.flatnonzero(begins), len(begins)).astype(np.int32)


def build_levels(symbols: np.ndarray) -> list[Level]:
    """The grammar's levels for well mixed 64-bit symbols, from the sequence itself to a short one."""
    levels = [Level(symbols)]
    turn = 0
    while len(symbols) > TOP:
        begins = np.append(True, symbols[1:] != symbols[:-1])
        if not begins.all():
            level = levels[-1]
            _grouped(level, begins)
            level.blocks = True
            size = np.diff(level.first).astype(np.uint64)
            symbols = symbols[level.first[:-1]]
            symbols = np.where(size > 1, mix(symbols + mix(size)), symbols)
            levels.append(Level(symbols))
        half = (symbols >> np.uint64(turn % 64)) & np.uint64(1) == 1
        turn += 1
        begins = np.append(True, half[:-1] | ~half[1:])
        if not begins.all():
            level = levels[-1]
            _grouped(level, begins)
            head, last = level.first[:-1], level.first[1:] - 1
            symbols = np.where(last > head, mix(mix(symbols[head]) + symbols[last]), symbols[head])
            levels.append(Level(symbols))
    return levels


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from places ``a`` and ``b`` on are equal, for each pair of places.

    The sequence must end with a symbol that occurs nowhere else, and no place may meet itself.
    """
    begin, query = a, np.arange(len(a))
    a, b = a.copy(), b.copy()
    stopped = []
    for level in levels[:-1]:
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            inside = (level.first[level.up[x]] != x) | (level.first[level.up[y]] != y)
            live = live[inside & (level.symbols[x] == level.symbols[y])]
            x, y = a[live], b[live]
            step = level.step(x, y)
            a[live], b[live] = x + step, y + step
        equal = level.symbols[a] == level.symbols[b]
        stopped.append((query[~equal], a[~equal], b[~equal]))
        query, a, b = query[equal], level.up[a[equal]].astype(np.int64), level.up[b[equal]].astype(np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        if depth < len(levels) - 1:
            query, a, b = (np.concatenate(both) for both in zip((query, level.first[a].astype(np.int64), level.first[b].astype(np.int64)), stopped[depth], strict=True))
        live = np.arange(len(a))
        while len(live):
            live = live[level.symbols[a[live]] == level.symbols[b[live]]]
            step = level.step(a[live], b[live])
            a[live] += step
            b[live] += step
    out = np.empty(len(begin), np.int64)
    out[query] = a
    return out - begin
