"""Canonical length-limited Huffman codes over integer ids, encoded and decoded as whole arrays."""

from __future__ import annotations

import numpy as np

#: Longest code in bits; the decoding table has 2 to this power entries.
MAX_LENGTH = 18
#: Ids between two points where decoding can begin.
STRIDE = 512


def code_lengths(counts: np.ndarray, limit: int = MAX_LENGTH) -> np.ndarray:
    """The best code lengths of at most ``limit`` bits (package-merge); 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes of more than {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    level, from_leaves = leaves, []
    for _ in range(limit - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate((leaves, packages))
        by_weight = np.argsort(merged, kind="stable")
        from_leaves.append(by_weight < len(leaves))
        level = merged[by_weight]
    take = 2 * len(leaves) - 2
    for leaf in reversed(from_leaves):
        chosen = int(leaf[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    lengths[order[:take]] += 1
    return lengths


class Code:
    """A canonical code: codes of equal length count upwards with the id, and longer codes follow shorter ones."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        self.limit = int(lengths.max(initial=1))
        shares = np.uint64(1) << (self.limit - lengths[order].astype(np.uint64))
        starts = np.cumsum(shares) - shares
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> (self.limit - lengths[order].astype(np.uint64))
        self.table = np.zeros(1 << self.limit, np.uint32)  # id and length for each possible next bits
        self.table[: int(shares.sum())] = np.repeat(order.astype(np.uint32) << np.uint32(5) | lengths[order].astype(np.uint32), shares.astype(np.int64))

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
        """Encode consecutive groups of ``ids``; each starts on a byte and gets a bit offset for every ``STRIDE`` ids."""
        if not len(ids):
            return [b""] * len(sizes), [np.empty(0, np.int64)] * len(sizes)
        bits = self.lengths[ids].astype(np.int64)
        ends = np.concatenate(([0], np.cumsum(bits)))
        first = np.concatenate(([0], np.cumsum(sizes)))
        octets = -(-(ends[first[1:]] - ends[first[:-1]]) // 8)
        start = np.concatenate(([0], np.cumsum(octets)))
        at = ends[:-1] + np.repeat(start[:-1] * 8 - ends[first[:-1]], sizes)
        value = self.codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
        words = int(start[-1]) // 4 + 2
        high = np.bincount(at >> 5, (value >> np.uint64(32)).astype(np.float64), words)
        low = np.bincount((at >> 5) + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), words)
        data = (high + low).astype(np.uint64).astype(">u4").tobytes()  # codes never overlap, so sums are exact
        return ([data[a:b] for a, b in zip(start[:-1].tolist(), start[1:].tolist())],
                [at[a:b:STRIDE] - 8 * s for a, b, s in zip(first[:-1].tolist(), first[1:].tolist(), start.tolist())])

    def decode(self, data: bytes, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids of runs that begin at bit ``offsets`` and have ``sizes`` ids; all runs advance side by side."""
        octets = np.frombuffer(data + b"\0\0\0\0", np.uint8).astype(np.uint32)
        windows = octets[:-3] << np.uint32(24) | octets[1:-2] << np.uint32(16) | octets[2:-1] << np.uint32(8) | octets[3:]
        order = np.argsort(-sizes, kind="stable")
        at, target = offsets[order].astype(np.int64), (np.cumsum(sizes) - sizes)[order]
        active = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), side="left")
        ids = np.empty(int(sizes.sum()), np.uint32)
        for step, n in enumerate(active.tolist()):
            now = at[:n]
            found = self.table[(windows[now >> 3] << (now & 7).astype(np.uint32)) >> np.uint32(32 - self.limit)]
            ids[target[:n] + step] = found >> np.uint32(5)
            now += (found & np.uint32(31)).astype(np.int64)
        return ids
