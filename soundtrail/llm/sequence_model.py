"""A linear-chain conditional random field over short token runs, in NumPy.

Training maximises the regularised likelihood of a small labelled set with the
forward-backward recursions; decoding is Viterbi. Both work on all runs of a
batch at once, one NumPy step for each token position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BATCH_TOKENS = 1 << 14  # tokens decoded at once, padding included
OUTSIDE = 0  # the label of a token that belongs to nothing; it also surrounds every run


def _pack(runs: list[list[list[int]]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature ids ``(run, position, feature)``, padded with -1, and the length of each run."""
    lengths = np.array([len(r) for r in runs])
    packed = np.full((len(runs), lengths.max(), width), -1, dtype=np.int64)
    for i, run in enumerate(runs):
        for t, features in enumerate(run):
            packed[i, t, :len(features)] = features
    return packed, lengths


def _log_sum(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(scores - top).sum(axis=axis))


@dataclass
class ChainModel:
    """Weights of features by label, and of transitions between labels."""

    labels: list[str]
    features: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray

    def encode(self, run: list[list[str]]) -> list[list[int]]:
        """Known features of each token; unknown ones carry no weight."""
        return [[self.features[f] for f in token if f in self.features] for token in run]

    def _scores(self, packed: np.ndarray) -> np.ndarray:
        padded = np.vstack([self.emission, np.zeros(len(self.labels))])
        return padded[packed].sum(axis=2)

    def decode(self, runs: list[Sequence[list[str]]]) -> list[list[str]]:
        """The likeliest labels of every run. Runs of similar length share a batch, long ones go in pieces."""
        result: list[list[str]] = [[] for _ in runs]
        order, at = sorted(range(len(runs)), key=lambda i: len(runs[i])), 0
        while at < len(order):
            end = at + 1
            while end < len(order) and (end + 1 - at) * len(runs[order[end]]) <= BATCH_TOKENS:
                end += 1
            if len(runs[order[at]]) > BATCH_TOKENS:
                paths = [self._long_path(runs[order[at]])]
            else:
                packed, lengths = self._packed([runs[i][:] for i in order[at:end]])
                paths = self._viterbi(self._scores(packed), lengths)
            for i, path in zip(order[at:end], paths):
                result[i] = [self.labels[k] for k in path]
            at = end
        return result

    def _packed(self, runs: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self.encode(run) for run in runs]
        return _pack(encoded, max(1, max(len(f) for r in encoded for f in r)))

    def _long_path(self, run: Sequence[list[str]]) -> list[int]:
        """Viterbi over one run, piece by piece: a piece starts from the best scores that the one before it reached."""
        back, best = np.zeros((len(run), len(self.labels)), dtype=np.int8), None
        for at in range(0, len(run), BATCH_TOKENS):
            for t, score in enumerate(self._scores(self._packed([run[at:at + BATCH_TOKENS]])[0])[0], at):
                through = self.transition[[OUTSIDE]] if best is None else best[:, None] + self.transition
                back[t], best = through.argmax(axis=0), through.max(axis=0) + score
        path = [int((best + self.transition[:, OUTSIDE]).argmax())]
        for t in range(len(run) - 1, 0, -1):
            path.append(int(back[t, path[-1]]))
        return path[::-1]

    def _viterbi(self, scores: np.ndarray, lengths: np.ndarray) -> list[list[int]]:
        best = scores[:, 0] + self.transition[OUTSIDE]
        back = np.zeros(scores.shape, dtype=np.int8)
        for t in range(1, scores.shape[1]):
            through = best[:, :, None] + self.transition
            back[:, t] = through.argmax(axis=1)
            best = np.where((t < lengths)[:, None], through.max(axis=1) + scores[:, t], best)
        last = (best + self.transition[:, OUTSIDE]).argmax(axis=1)
        paths = []
        for i, (label, length) in enumerate(zip(last.tolist(), lengths.tolist())):
            path = [label]
            for t in range(length - 1, 0, -1):
                path.append(int(back[i, t, path[-1]]))
            paths.append(path[::-1])
        return paths

    @classmethod
    def train(cls, runs: list[list[list[str]]], targets: list[list[str]], steps: int = 300,
              rate: float = 0.5, penalty: float = 0.02) -> ChainModel:
        """Fit to labelled runs by gradient steps scaled for each weight."""
        labels = ["O"] + sorted({x for t in targets for x in t} - {"O"})
        names = {f: i for i, f in enumerate(sorted({f for r in runs for t in r for f in t}))}
        model = cls(labels, names, np.zeros((len(names), len(labels))), np.zeros((len(labels),) * 2))
        packed, lengths = _pack([model.encode(r) for r in runs], max(len(t) for r in runs for t in r))
        n, longest, _ = packed.shape
        inside = np.arange(longest) < lengths[:, None]
        truth = np.zeros((n, longest, len(labels)))
        for i, target in enumerate(targets):
            truth[i, np.arange(len(target)), [labels.index(x) for x in target]] = 1
        # Transitions of the labelled paths, the surrounding outside label included.
        rows = [[OUTSIDE] + [labels.index(x) for x in t] + [OUTSIDE] for t in targets]
        steps_seen = np.zeros_like(model.transition)
        for row in rows:
            np.add.at(steps_seen, (row[:-1], row[1:]), 1)
        squares = [np.full_like(model.emission, 1e-6), np.full_like(model.transition, 1e-6)]
        for _ in range(steps):
            scores, move = model._scores(packed), model.transition
            forward = np.zeros_like(scores)
            backward = np.zeros_like(scores)
            forward[:, 0] = scores[:, 0] + move[OUTSIDE]
            for t in range(1, longest):
                forward[:, t] = _log_sum(forward[:, t - 1][:, :, None] + move, 1) + scores[:, t]
            backward[:, -1] = move[:, OUTSIDE]
            for t in range(longest - 2, -1, -1):
                onward = _log_sum(move + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
                backward[:, t] = np.where((t + 1 < lengths)[:, None], onward, move[:, OUTSIDE])
            total = _log_sum(forward[:, 0] + backward[:, 0], 1)
            marginal = np.exp(forward + backward - total[:, None, None]) * inside[:, :, None]
            expected = np.zeros_like(move)
            expected[OUTSIDE] += marginal[:, 0].sum(axis=0)
            expected[:, OUTSIDE] += marginal[np.arange(n), lengths - 1].sum(axis=0)
            for t in range(1, longest):
                joint = np.exp(forward[:, t - 1][:, :, None] + move
                               + (scores[:, t] + backward[:, t])[:, None, :] - total[:, None, None])
                expected += (joint * inside[:, t][:, None, None]).sum(axis=0)
            by_feature = np.zeros((len(names) + 1, len(labels)))
            np.add.at(by_feature, packed, ((truth - marginal) * inside[:, :, None])[:, :, None, :])
            for weights, gradient, square in zip(
                    (model.emission, model.transition), (by_feature[:-1], steps_seen - expected), squares):
                gradient = gradient - penalty * weights
                square += gradient ** 2
                weights += rate * gradient / np.sqrt(square)
        return model
