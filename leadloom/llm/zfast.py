"""A vectorized z-fast trie (Belazzougui, Boldi and Vigna, 2010) over one shard of sequences.

The trie is compacted: each node represents a whole edge, covering the depths (parent depth, node depth].
A node's handle is its prefix at the two-fattest of those depths, the one with the most trailing zero bits.
A binary search that always probes the two-fattest remaining length only needs to look up handles, so a
sequence's exit node is found in a logarithmic number of hash lookups.

The trie never reads individual symbols. Sequences are represented only by their prefix hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROOT = 0


def two_fattest(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the integer in (`low`, `high`] with the most trailing zero bits."""
    shift = np.frexp(low ^ high)[1] - 1
    return high >> shift << shift


class ZFastTrie:
    """A trie over sequences of the given `lengths`. `prefixes` holds each one's prefix hashes, empty prefix first.

    Each node has a `parent`, a `depth` and a `witness`, a sequence that starts with the node's prefix. `end`
    holds the terminal node of each sequence. The root is its own parent.
    """

    def __init__(self, prefixes: pa.Array, lengths: np.ndarray):
        self.prefixes, self.lengths = prefixes, lengths
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        self.parent, self.depth, self.witness = np.zeros((3, 1), np.int64)
        self.end = np.zeros(len(lengths), np.int64)
        # In random order, each batch usually halves the sequences competing for a branch, so few batches are needed.
        pending = np.random.default_rng(0).permutation(len(lengths))
        while pending.size:
            pending = self._insert_batch(pending)

    def over_subtrees(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate `values` over each node's subtree. Pointer jumping doubles the levels covered at each step."""
        totals = values.copy()
        ancestors = np.append(-1, self.parent[1:])
        while (active := np.flatnonzero(ancestors >= 0)).size:
            combine.at(totals, ancestors[active], totals[active])
            ancestors[active] = ancestors[ancestors[active]]
        return totals

    def _insert_batch(self, batch: np.ndarray) -> np.ndarray:
        """Insert a batch of sequences. If several need the same new branch, insert one and return the rest to retry."""
        exit_nodes, exit_depths = self._exits(batch)
        self.end[batch] = split_nodes = self._split(exit_nodes, exit_depths)
        has_suffix = exit_depths < self.lengths[batch]
        batch = batch[has_suffix]
        split_nodes = split_nodes[has_suffix]
        branches = (
            self._hashes(batch, exit_depths[has_suffix] + 1).dictionary_encode().indices
        )
        _, first_idx = np.unique(branches.to_numpy(), return_index=True)
        self.end[batch[first_idx]] = self._add(
            split_nodes[first_idx], self.lengths[batch[first_idx]], batch[first_idx]
        )
        return np.delete(batch, first_idx)

    def _exits(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sequence's exit node, on whose edge it ends or diverges from the trie, and its exit depth."""
        parent_depths = self.depth[self.parent[1:]]
        witnesses = self.witness[1:]
        nodes = self._fat_binary_search(
            batch, self._hashes(witnesses, two_fattest(parent_depths, self.depth[1:]))
        )
        # If a sequence exits an edge above its handle, the search only reaches the exit node's parent.
        longer = np.flatnonzero(self.lengths[batch] > self.depth[nodes])
        children = _lookup_nodes(
            self._hashes(batch[longer], self.depth[nodes[longer]] + 1),
            self._hashes(witnesses, parent_depths + 1),
        )
        nodes[longer] = np.where(children == ROOT, nodes[longer], children)
        return nodes, self._shared_depths(batch, nodes)

    def _fat_binary_search(self, batch: np.ndarray, handles: pa.Array) -> np.ndarray:
        """Return each sequence's exit node or that node's parent."""
        nodes = np.full(len(batch), ROOT)
        high = self.lengths[batch]
        while (active := np.flatnonzero(self.depth[nodes] < high)).size:
            probe = two_fattest(self.depth[nodes[active]], high[active])
            found = _lookup_nodes(self._hashes(batch[active], probe), handles)
            hit = found != ROOT
            nodes[active[hit]] = found[hit]
            high[active[~hit]] = probe[~hit] - 1
        return nodes

    def _shared_depths(self, batch: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix of each sequence and its node."""
        low = np.zeros(len(batch), np.int64)
        high = np.minimum(self.lengths[batch], self.depth[nodes])
        while (low < high).any():
            mid = (low + high + 1) // 2
            is_match = np.asarray(
                pc.equal(
                    self._hashes(batch, mid), self._hashes(self.witness[nodes], mid)
                )
            )
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return low

    def _split(self, nodes: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the node at the given depth on each node's edge, splitting the edge if none exists there."""
        needs_split = depths < self.depth[nodes]
        split_keys, inverse = np.unique(
            nodes[needs_split] << 32 | depths[needs_split], return_inverse=True
        )
        edges = split_keys >> 32
        new_nodes = self._add(
            self.parent[edges], split_keys & 0xFFFFFFFF, self.witness[edges]
        )
        same_edge_as_prev = np.diff(edges, prepend=-1) == 0
        is_deepest = np.diff(edges, append=-1) != 0
        self.parent[new_nodes[same_edge_as_prev]] = new_nodes[same_edge_as_prev] - 1
        self.parent[edges[is_deepest]] = new_nodes[is_deepest]
        split_nodes = nodes.copy()
        split_nodes[needs_split] = new_nodes[inverse]
        return split_nodes

    def _add(
        self, parents: np.ndarray, depths: np.ndarray, witnesses: np.ndarray
    ) -> np.ndarray:
        new_nodes = len(self.parent) + np.arange(len(parents))
        self.parent = np.append(self.parent, parents)
        self.depth = np.append(self.depth, depths)
        self.witness = np.append(self.witness, witnesses)
        return new_nodes

    def _hashes(self, sequences: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return self.prefixes.take(self.starts[sequences] + lengths)


def _lookup_nodes(hashes: pa.Array, keys: pa.Array) -> np.ndarray:
    """Look up the node for each hash, or `ROOT` if there is no match. `keys` has one entry per non-root node."""
    return pc.index_in(hashes, keys).fill_null(-1).to_numpy() + 1
