"""A linear-chain conditional random field that gives every word of a text a label.

A word's evidence comes from its beginning and ending, the letter groups within it, and the word
itself; all of these share one hashed table of weights. Neighbouring words are tied by learned
transition weights, and sums over all labellings (forward and backward) give each word's
probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Weights per label, shared by all features.
BUCKETS = 1 << 16
#: Letters in a group, the marks at a word's beginning and end included.
GROUPS = (2, 3, 4)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BEGIN, _END = "\x02", "\x03"


def _bucket(codes: np.ndarray) -> np.ndarray:
    return ((codes * _FACTOR) >> np.uint64(64 - 16)).astype(np.int64)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows with one column per kind of feature, and the first row of each word.

    Each letter has a row for the groups that begin with it. ``BUCKETS`` stands for no feature.
    """
    letters = np.frombuffer("".join(f"{_BEGIN}{w}{_END}" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.flatnonzero(letters == ord(_BEGIN))
    word = np.cumsum(letters == ord(_BEGIN))
    features = np.full((len(letters), len(GROUPS) + 1), BUCKETS, np.int64)
    codes = letters
    for size in range(2, max(GROUPS) + 1):
        codes = codes[:-1] * _FACTOR + letters[size - 1 :]
        if size in GROUPS:
            own = word[: len(codes)] == word[size - 1 :]
            features[: len(codes), GROUPS.index(size)] = np.where(own, _bucket(codes + np.uint64(size)), BUCKETS)
    place = np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    powers = np.cumprod(np.full(int(place.max()) + 1, _FACTOR), dtype=np.uint64)
    features[starts, -1] = _bucket(np.add.reduceat(letters * powers[place], starts))
    return features, starts


@dataclass
class ChainLayout:
    """Texts of different lengths, laid out so that their n-th words lie side by side."""

    order: np.ndarray
    begin: np.ndarray

    @classmethod
    def of(cls, first: np.ndarray) -> ChainLayout:
        sizes = np.diff(first)
        rank = np.empty(len(sizes), np.int64)
        rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
        place = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
        order = np.lexsort((np.repeat(rank, sizes), place))
        return cls(order, np.append(0, np.cumsum(np.bincount(place))))


class LabelChain:
    """Weights of features and transitions for a list of labels."""

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.weights = np.zeros((BUCKETS + 1, len(labels)), np.float32)
        self.transitions = np.zeros((len(labels), len(labels)), np.float32)

    def evidence(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Each word's score for each label."""
        total = self.weights[features[:, 0]]
        for column in features.T[1:]:
            total += self.weights[column]
        return np.add.reduceat(total, starts)

    def messages(self, scores: np.ndarray, layout: ChainLayout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward sums, backward sums and word factors in the layout's order, each scaled to stay in range."""
        factor = np.exp(scores - scores.max(axis=1, keepdims=True))[layout.order]
        step = np.exp(self.transitions - self.transitions.max())
        begin = layout.begin.tolist()
        forward, backward = factor.copy(), np.ones_like(factor)
        for low, mid, high in zip(begin, begin[1:], begin[2:], strict=False):
            before = forward[low : low + high - mid]
            now = before @ step
            now *= factor[mid:high]
            now /= now.sum(axis=1, keepdims=True)
            forward[mid:high] = now
        for low, mid, high in reversed(list(zip(begin, begin[1:], begin[2:], strict=False))):
            after = (backward[mid:high] * factor[mid:high]) @ step.T
            after /= after.sum(axis=1, keepdims=True)
            backward[low : low + high - mid] = after
        return forward, backward, factor

    def probabilities(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each word's probability of each label, given the scores of all words of its text."""
        if not len(scores):
            return scores
        layout = ChainLayout.of(first)
        forward, backward, _ = self.messages(scores, layout)
        forward *= backward
        forward /= forward.sum(axis=1, keepdims=True)
        out = np.empty_like(forward)
        out[layout.order] = forward
        return out

    def _expected_transitions(self, scores: np.ndarray, layout: ChainLayout) -> tuple[np.ndarray, np.ndarray]:
        forward, backward, factor = self.messages(scores, layout)
        step = np.exp(self.transitions - self.transitions.max())
        total = np.zeros(step.shape)
        for low, mid, high in zip(layout.begin, layout.begin[1:], layout.begin[2:], strict=False):
            before, after = forward[low : low + high - mid], backward[mid:high] * factor[mid:high]
            scale = np.einsum("ni,ij,nj->n", before, step, after)
            total += step * (before.T @ (after / scale[:, None]))
        own = forward * backward
        out = np.empty_like(own)
        out[layout.order] = own / own.sum(axis=1, keepdims=True)
        return out, total

    def fit(self, texts: list[list[str]], labels: list[np.ndarray], passes: int = 40, rate: float = 0.3, decay: float = 1e-4) -> LabelChain:
        """Fit all weights to labelled words by gradient steps with a size of their own for each weight."""
        first = np.cumsum([0, *map(len, texts)])
        known = {}
        words = np.array([known.setdefault(w, len(known)) for text in texts for w in text])
        features, starts = word_features(list(known))
        owner = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(features)))
        truth = np.concatenate(labels)
        layout = ChainLayout.of(first)
        inner = np.ones(len(truth), bool)
        inner[first[:-1]] = False
        count = len(self.labels)
        seen = np.bincount(truth[np.flatnonzero(inner) - 1] * count + truth[inner], minlength=count**2).reshape(count, count)
        wanted = np.eye(count)[truth]
        moments = [np.zeros(self.weights.shape), np.zeros(self.transitions.shape)]
        for _ in range(passes):
            own, moves = self._expected_transitions(self.evidence(features, starts)[words], layout)
            missing = np.stack([np.bincount(words, d, len(known)) for d in (wanted - own).T], axis=1)[owner]
            slopes = np.zeros(self.weights.shape)
            for column in features.T:
                slopes += np.stack([np.bincount(column, d, BUCKETS + 1) for d in missing.T], axis=1)
            slopes[BUCKETS] = 0
            for weights, slope, moment in zip((self.weights, self.transitions), (slopes, seen - moves), moments, strict=True):
                slope = slope / len(truth) - decay * weights / len(truth)
                moment += slope**2
                weights += (rate * slope / np.sqrt(moment + 1e-16)).astype(np.float32)
        return self
