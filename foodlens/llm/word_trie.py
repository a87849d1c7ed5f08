"""A double-array trie over sequences of small numbers, stepped for many positions at once.

State ``s`` has a child for symbol ``c`` if ``check[base[s] + c]`` is ``s``; that slot is
then the child's own state.  Both lookups are array reads, so numpy moves the states of
all positions of a text together.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SYMBOLS = 128  # symbols are below this number
DRAWS = 1000  # bases that a node may try


class DoubleArray:
    """The trie of ``count`` keys, given symbol by symbol: ``columns`` yields every key's
    first symbol, then every key's second, and so on.  -1 ends a key early."""

    def __init__(self, count: int, columns: Iterable[np.ndarray]):
        parent = np.zeros(count, np.int64)  # node each key has reached; 0 is the root
        parents, symbols, nodes = [], [], 1
        for column in columns:
            going = column >= 0
            edges, child = np.unique(parent[going] * SYMBOLS + column[going], return_inverse=True)
            parents.append(edges // SYMBOLS)
            symbols.append(edges % SYMBOLS)
            parent[going] = nodes + child
            nodes += len(edges)
        slot, self.base, self.check, self.mask = _place(np.concatenate(parents), np.concatenate(symbols), nodes)
        self.root = slot[0]
        self.accepting = slot[parent]  # state in which each key ends

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The states' children by ``symbols``; -1 where there is none.  States are
        those of positions still alive."""
        slots = (self.base[states] + symbols) & self.mask
        return np.where(self.check[slots] == states, slots, -1)


def _place(parents: np.ndarray, symbols: np.ndarray, nodes: int, room: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Find a base for every node, so that no two children share a slot.

    ``parents`` (in order) and ``symbols`` are those of nodes 1, 2, ...  Nodes with many
    children go first, while the array is empty.  Nodes with equally many draw bases
    together; those whose slots are taken draw again.  If some keep missing, the array
    is made twice as large."""
    size = 1 << max(10, (room * nodes + 2 * SYMBOLS).bit_length())
    draw = np.random.default_rng(17)
    base, check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
    taken = np.zeros(size, bool)
    base_of, slot = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
    taken[0] = True  # the root's
    owners, first, count = np.unique(parents, return_index=True, return_counts=True)
    for children in np.unique(count)[::-1]:
        which = np.flatnonzero(count == children)
        edges, draws = first[which][:, None] + np.arange(children), 0
        while len(which):
            if (draws := draws + 1) > DRAWS:
                return _place(parents, symbols, nodes, 2 * room)
            bases = draw.integers(0, size, len(which))
            slots = (bases[:, None] + symbols[edges]) & (size - 1)
            free = np.flatnonzero(~taken[slots].any(axis=1))
            _, earliest = np.unique(slots[free].ravel(), return_index=True)
            alone = np.bincount(earliest // children, minlength=len(free)) == children
            good = free[alone]
            taken[slots[good].ravel()] = True
            base_of[owners[which[good]]] = bases[good]
            slot[1 + edges[good].ravel()] = slots[good].ravel()
            left = np.ones(len(which), bool)
            left[good] = False
            which, edges = which[left], edges[left]
    base[slot] = base_of
    check[slot[1:]] = slot[parents]
    return slot, base, check, size - 1
