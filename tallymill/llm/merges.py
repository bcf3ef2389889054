"""The merges of byte-level BPE, on a segment tree per piece, for code that runs inside tasks.

Within a piece, the two neighbouring parts whose joined bytes have the lowest rank are merged, the leftmost first,
until no two neighbours join to a token. The tree has a leaf per byte position. The leaf of a live part holds
``rank * width + position`` for the pair that starts there, and inner nodes hold minima, so the root names the next
merge. A merge changes three leaves: the part that is absorbed, the part that grows, and the live part before it.
A piece of n bytes therefore takes O(n log n) steps.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import to_list_array, get_text_bytes

# Pieces shorter than one of these widths are many, so their trees advance in step as rows of one array.
_TREE_WIDTHS = (8, 16, 32, 64, 128)

# The id at a position where no part begins.
_NO_PART = -1


class BytePairMerger:
    """A vocabulary's ranks, which are also its ids, arranged for merging. ``tokens`` lists the bytes of each id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.no_rank = max(ranks.values()) + 1
        by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_id.get(rank) for rank in range(self.no_rank)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = {
            self._pair_key(ranks[token[:cut]], ranks[token[cut:]]): rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pair_keys = pd.Index(list(pairs), np.int64)
        self.pair_ranks = np.array([*pairs.values(), self.no_rank])

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of each piece, none of which is empty. A piece that is a token needs no merges."""
        data, lengths = get_text_bytes(pieces)
        starts = np.cumsum(lengths) - lengths
        ids = np.full(len(data), _NO_PART, np.int32)
        ids[starts] = (
            pc.index_in(pieces.cast(pa.binary()), self.tokens)
            .fill_null(_NO_PART)
            .to_numpy()
        )
        size_class = np.where(
            ids[starts] == _NO_PART,
            np.searchsorted(_TREE_WIDTHS, lengths, side="right"),
            -1,
        )
        for number, width in enumerate(_TREE_WIDTHS):
            filled = np.arange(width) < lengths[size_class == number, None]
            places = (starts[size_class == number, None] + np.arange(width))[filled]
            parts = np.full(filled.shape, _NO_PART)
            parts[filled] = self.byte_ids[data[places]]
            ids[places] = self._merge_in_step(parts)[filled]
        is_long = size_class == len(_TREE_WIDTHS)
        for start, length in zip(starts[is_long], lengths[is_long]):
            merged = merge_piece(
                data[start : start + length].tobytes(), self.ranks, self.no_rank
            )
            ids[start : start + len(merged)] = merged
        return to_list_array(
            ids[ids != _NO_PART],
            np.add.reduceat(ids != _NO_PART, starts, dtype=np.int64),
        )

    def _pair_key(self, left, right):
        return (left + 1) * (self.no_rank + 1) + right + 1

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[self.pair_keys.get_indexer(self._pair_key(left, right))]

    def _merge_in_step(self, rows: np.ndarray) -> np.ndarray:
        """Do one merge in every unfinished row at a time. Each row ends in padding, which pairs with nothing."""
        count, width = rows.shape
        parts, place = rows.ravel(), np.arange(rows.size)
        following = place + 1
        preceding = np.roll(place.reshape(rows.shape), 1, axis=1).ravel()
        trees = np.empty((count, 2 * width), np.int32)
        trees[:, width:] = self._rank(parts, np.roll(parts, -1)).reshape(
            rows.shape
        ) * width + np.arange(width)
        levels = [width >> depth for depth in range(1, width.bit_length())]
        for first in levels:
            children = trees[:, 2 * first : 4 * first]
            trees[:, first : 2 * first] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        nodes, row = trees.ravel(), np.arange(count)
        while len(row := row[trees[row, 1] < self.no_rank * width]):
            merged, position = np.divmod(trees[row, 1].astype(np.int64), width)
            at = row * width + position
            before, absorbed = preceding[at], following[at]
            after = following[absorbed]
            parts[at], parts[absorbed], following[at], preceding[after] = (
                merged,
                _NO_PART,
                after,
                at,
            )
            no_pair = np.full_like(at, self.no_rank)
            ranks = [
                self._rank(parts[before], merged),
                self._rank(merged, parts[after]),
                no_pair,
            ]
            changed = np.array([before, at, absorbed]) - row * width
            tree = row * 2 * width
            node = width + changed
            nodes[tree + node] = np.array(ranks) * width + changed
            for _ in levels:
                left = tree + (node & -2)
                node >>= 1
                nodes[tree + node] = np.minimum(nodes[left], nodes[left + 1])
        return parts.reshape(rows.shape)


def merge_piece(piece: bytes, ranks: Mapping[bytes, int], no_rank: int) -> list[int]:
    """The ids of one piece of any length. ``no_rank`` is above all ranks."""
    rank_of, n = ranks.get, len(piece)
    no_pair = no_rank * n
    tree = (
        [no_pair] * n
        + [rank_of(piece[at : at + 2], no_rank) * n + at for at in range(n - 1)]
        + [no_pair]
    )
    for node in range(n - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(node: int, value: int) -> None:
        while node and tree[node] != value:
            tree[node] = value
            sibling = tree[node ^ 1]
            if sibling < value:
                value = sibling
            node >>= 1

    following = list(range(1, n + 1))
    preceding = list(range(-1, n))
    while tree[1] < no_pair:
        at = tree[1] % n
        absorbed, before = following[at], preceding[at]
        end = following[at] = following[absorbed]
        preceding[end] = at
        update(n + absorbed, no_pair)
        if before >= 0:
            update(n + before, rank_of(piece[before:end], no_rank) * n + before)
        update(
            n + at,
            (
                rank_of(piece[at : following[end]], no_rank) * n + at
                if end < n
                else no_pair
            ),
        )

    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : following[at]]])
        at = following[at]
    return ids
