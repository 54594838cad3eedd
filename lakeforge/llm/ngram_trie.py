"""A compact n-gram trie over bytes with smoothed, quantised log probabilities.

A level holds the contexts of one length, read backwards from the byte just before the
predicted one, so one walk finds the longest known context. Each context has its children, one
byte longer, and its successors: the bytes seen after it, with their log probabilities. Where
children and successors begin are monotone sequences, kept in Elias-Fano form. A byte is found
by binary search within its context's own stretch, so no level stores absolute keys.

All arrays live in one buffer. A trie opens on bytes or on a memory-mapped file without
copying it.
"""

from __future__ import annotations

import io

import numpy as np

SYMBOLS = 256
#: Distinct values of a quantised array.
STEPS = 256


class MonotoneSequence:
    """A non-decreasing sequence: low bits packed, high parts counted in unary."""

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        n, top = len(values), int(values[-1])
        width = max(0, (top // n).bit_length() - 1)
        high = (values >> width) + np.arange(n)
        bits = np.zeros((int(high[-1]) // 64 + 1) * 64, np.uint8)
        bits[high] = 1
        words = np.packbits(bits, bitorder="little").view("<u8")
        ranks = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
        low = (values[:, None] >> np.arange(width) & 1).astype(np.uint8).ravel()
        return [np.array([width]), words, ranks.astype("<u4"),
                np.packbits(np.concatenate((low, np.zeros(64, np.uint8))), bitorder="little")]

    def __init__(self, arrays: list[np.ndarray]):
        (self.width,), self.words, self.ranks, self.low = arrays

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ranks, at, side="right") - 1
        inside = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little")
        ones = np.cumsum(inside, axis=1, dtype=np.uint8)
        bit = (ones > (at - self.ranks[word])[:, None]).argmax(axis=1)
        value = (word * 64 + bit - at) << self.width
        for k in range(self.width):
            place = at * self.width + k
            value |= (self.low[place >> 3].astype(np.int64) >> (place & 7) & 1) << k
        return value


def _quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean values of equally filled steps, and each value's step."""
    order = np.argsort(values, kind="stable")
    step = np.empty(len(values), np.uint8)
    step[order] = np.arange(len(values)) * STEPS // len(values)
    number = np.maximum(1, np.bincount(step, minlength=STEPS))
    return np.bincount(step, values, STEPS) / number, step


def _reversed(grams: np.ndarray, n: int) -> np.ndarray:
    turned = np.zeros_like(grams)
    for k in range(n):
        turned |= (grams >> 8 * k & 255) << 8 * (n - 1 - k)
    return turned


def build_trie(grams: np.ndarray, counts: np.ndarray, order: int,
               pairs: tuple[np.ndarray, np.ndarray] | None = None) -> bytes:
    """The trie of all contexts shorter than ``order``, from the counts of the longest n-grams.

    A gram is an integer whose lowest byte comes last in the text. Probabilities are
    Witten-Bell estimates: a context leaves as much to the next shorter one as it has seen
    different bytes, and the shortest leaves its share to all bytes alike.

    ``pairs`` are the counts of byte pairs in the whole text. With them, ``grams`` may be a part
    of the text's n-grams, as long as it has all that agree in the two bytes before the last;
    chances after those contexts are the same as in the trie of the whole.
    """
    arrays, chances, shorter, above = [np.array([order])], None, None, None
    for n in range(order):
        source, number = pairs if pairs and n < 2 else (grams, counts)
        found, at = np.unique(source & (1 << 8 * (n + 1)) - 1, return_inverse=True)
        if not len(found) and n:
            arrays[0][0] = n
            break
        number = np.bincount(at, number, len(found))
        contexts, of = np.unique(found >> 8, return_inverse=True)
        kinds, total = np.bincount(of), np.bincount(of, number)
        left = kinds / (total + kinds)
        if n:
            chances = number / (total + kinds)[of] + left[of] * chances[
                np.searchsorted(shorter, found & (1 << 8 * n) - 1)]
        else:  # every byte can follow, seen or not
            left = left if len(left) else np.ones(1)
            chances = np.full(SYMBOLS, left[0] / SYMBOLS)
            chances[found] += number / (total + kinds)[of]
            found, contexts, of = np.arange(SYMBOLS), np.zeros(1, np.int64), np.zeros(SYMBOLS, np.int64)
        shorter = found

        path = _reversed(contexts, n)
        by_path = np.argsort(path)
        path, node = path[by_path], np.argsort(by_path)[of]
        if n:
            arrays += MonotoneSequence.encode(np.searchsorted(path >> 8, np.append(above, above[-1] + 1)))
            arrays.append((path & 255).astype(np.uint8))
        above = path
        successors = np.lexsort((found & 255, node))
        arrays += MonotoneSequence.encode(np.append(0, np.cumsum(np.bincount(node))))
        arrays.append((found[successors] & 255).astype(np.uint8))
        arrays += _quantised(np.log10(chances[successors]))
        arrays += _quantised(np.log10(left[by_path]))
    out = io.BytesIO()
    for array in arrays:
        head = f"{array.dtype.str} {len(array)}".encode().ljust(24)
        out.write(head + array.tobytes() + b"\0" * (-array.nbytes % 8))
    return out.getvalue()


class NgramTrie:
    """Reads a trie from a buffer."""

    def __init__(self, buffer):
        arrays, at = [], 0
        while at < len(buffer):
            kind, n = bytes(buffer[at:at + 24]).split()
            arrays.append(np.frombuffer(buffer, np.dtype(kind.decode()), int(n), at + 24))
            at += 24 + arrays[-1].nbytes + -arrays[-1].nbytes % 8
        order, *arrays = arrays
        self.children, self.successors, self.weights = [None], [], []
        for n in range(int(order[0])):
            if n:
                self.children.append((MonotoneSequence(arrays[:4]), arrays[4]))
                arrays = arrays[5:]
            self.successors.append((MonotoneSequence(arrays[:4]), *arrays[4:7]))
            self.weights.append(arrays[7:9])
            arrays = arrays[9:]

    @staticmethod
    def _search(starts: MonotoneSequence, symbols: np.ndarray, nodes: np.ndarray,
                wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each node's stretch of ``symbols`` has the wanted byte, and where."""
        low, end = starts[nodes], starts[nodes + 1]
        high = end.copy()
        while (low < high).any():
            middle = (low + high) >> 1
            under = (low < high) & (symbols[np.minimum(middle, len(symbols) - 1)] < wanted)
            high = np.where((low < high) & ~under, middle, high)
            low = np.where(under, middle + 1, low)
        return (low < end) & (symbols[np.minimum(low, len(symbols) - 1)] == wanted), low

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte after the bytes before it."""
        known = [(np.arange(len(grams)), np.zeros(len(grams), np.int64))]
        for n, level in enumerate(self.children[1:], 1):
            at, nodes = known[-1]
            there, place = self._search(*level, nodes, grams[at] >> 8 * n & 255)
            known.append((at[there], place[there]))
        score, still = np.zeros(len(grams)), np.ones(len(grams), bool)
        for n in reversed(range(len(known))):
            at, nodes = (part[still[known[n][0]]] for part in known[n])
            starts, symbols, means, steps = self.successors[n]
            there, place = self._search(starts, symbols, nodes, grams[at] & 255)
            score[at[there]] += means[steps[place[there]]]
            still[at[there]] = False
            means, steps = self.weights[n]
            score[at[~there]] += means[steps[nodes[~there]]]
        return score
