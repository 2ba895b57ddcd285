"""A small causal self-attention model over subword ids, in numpy.

The next id is predicted from one attention head over the ids before it, a table of what follows the last
id, and the ids' overall frequencies. Sequences are read in overlapping windows: the first half of a
window is context only, so each id is scored once, with at least half a window before it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Ids are 0 to SUBWORDS - 1; START pads the places before a text.
SUBWORDS, START = 128, 128
CONTEXT, SCORED, WIDTH = 32, 32, 16
#: Windows in one step of the training.
BATCH = 64


def windows(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows over texts that start at ``first`` (and end with it), and which of their last places hold an id.

    A window has CONTEXT ids before the SCORED ones; its targets are its last SCORED ids.
    """
    sizes = np.diff(first)
    counts = -(-sizes // SCORED)
    text = np.repeat(np.arange(len(sizes)), counts)
    at = SCORED * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    place = at[:, None] + np.arange(-CONTEXT, SCORED)
    inside = (place >= 0) & (place < sizes[text][:, None])
    taken = np.append(ids, START)[np.where(inside, place + first[text][:, None], len(ids))]
    return taken, inside[:, CONTEXT:]


#: For the i-th target, the id before it asks; ids up to there answer.
_ASK = np.arange(CONTEXT - 1, CONTEXT + SCORED - 1)
_BACK = _ASK[:, None] - np.arange(CONTEXT + SCORED)
_HIDDEN = np.where(_BACK < 0, np.float32(-1e9), np.float32(0))


class Attention:
    """Parameters: query, key and value of each id, a bias by distance, and the output tables."""

    def __init__(self, frequency: np.ndarray, seed: int = 1):
        draw = lambda *shape: np.random.default_rng([seed, *shape]).normal(0, 0.2, shape).astype(np.float32)
        self.weights = {
            "ask": draw(SUBWORDS + 1, WIDTH), "answer": draw(SUBWORDS + 1, WIDTH) * 1.1, "value": draw(SUBWORDS + 1, WIDTH) * 0.9, "distance": np.zeros(CONTEXT + SCORED, np.float32),
            "out": draw(WIDTH, SUBWORDS), "follow": np.zeros((SUBWORDS + 1, SUBWORDS), np.float32), "bias": np.log((frequency + 1) / (frequency + 1).sum()).astype(np.float32),
        }

    def _forward(self, taken: np.ndarray):
        p = self.weights
        ask, answer, value = p["ask"][taken[:, _ASK]], p["answer"][taken], p["value"][taken]
        heed = ask @ answer.transpose(0, 2, 1)
        heed += p["distance"][np.maximum(_BACK, 0)] + _HIDDEN
        heed -= heed.max(axis=2, keepdims=True)
        np.exp(heed, out=heed)
        heed /= heed.sum(axis=2, keepdims=True)
        context = heed @ value
        logits = (p["follow"] + p["bias"])[taken[:, _ASK]]
        logits += context @ p["out"]
        logits -= logits.max(axis=2, keepdims=True)
        return ask, answer, value, heed, context, logits

    def log_probabilities(self, taken: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each window's last SCORED ids; that of START is meaningless."""
        logits = self._forward(taken)[-1]
        targets = np.minimum(taken[:, CONTEXT:], SUBWORDS - 1)
        return np.take_along_axis(logits, targets[:, :, None], 2)[:, :, 0] - np.log(np.exp(logits, out=logits).sum(axis=2))

    def gradient(self, taken: np.ndarray, scored: np.ndarray) -> dict[str, np.ndarray]:
        """Slope of the mean negative log probability of the scored ids."""
        p = self.weights
        ask, answer, value, heed, context, logits = self._forward(taken)
        slope, share = np.exp(logits, out=logits), (scored / max(scored.sum(), 1)).astype(np.float32)
        slope *= (share / slope.sum(axis=2))[:, :, None]
        targets = np.minimum(taken[:, CONTEXT:], SUBWORDS - 1)
        slope.reshape(-1, SUBWORDS)[np.arange(targets.size), targets.ravel()] -= share.ravel()
        flat = slope.reshape(-1, SUBWORDS)
        d_context = slope @ p["out"].T
        d_heed = d_context @ value.transpose(0, 2, 1)
        d_heed -= np.einsum("wij,wij->wi", heed, d_heed)[:, :, None]
        d_heed *= heed

        def by_id(ids: np.ndarray, *rows: np.ndarray) -> np.ndarray:
            order = np.argsort(ids.ravel().astype(np.uint8), kind="stable")
            rows, ids = np.concatenate([x.reshape(ids.size, -1) for x in rows], axis=1)[order], ids.ravel()[order]
            first = np.flatnonzero(np.diff(ids, prepend=-1))
            sums = np.zeros((SUBWORDS + 1, rows.shape[1]), rows.dtype)
            sums[ids[first]] = np.add.reduceat(rows, first, axis=0)
            return sums

        last = by_id(taken[:, _ASK], d_heed @ answer, flat)
        seen = by_id(taken, d_heed.transpose(0, 2, 1) @ ask, heed.transpose(0, 2, 1) @ d_context)
        return {
            "ask": last[:, :WIDTH], "answer": seen[:, :WIDTH], "value": seen[:, WIDTH:],
            "distance": np.bincount(np.maximum(_BACK, 0).ravel(), (d_heed.sum(axis=0) * (_BACK >= 0)).ravel(), CONTEXT + SCORED).astype(np.float32),
            "out": context.reshape(-1, WIDTH).T @ flat, "follow": last[:, WIDTH:], "bias": flat.sum(axis=0),
        }

    def train(self, blocks: Iterable[tuple[np.ndarray, np.ndarray]], rate: float, steps: int) -> int:
        """Adam over all windows of ``blocks``, which are read once; returns their number.

        Windows too few for ``steps`` batches are used again until so many are done.
        """
        rng, few, total, step = np.random.default_rng(5), [], 0, 0
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}

        def batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            nonlocal total
            for taken, scored in blocks:
                total += len(taken)
                few.append((taken, scored)) if total < steps * BATCH else few.clear()
                for chosen in np.array_split(rng.permutation(len(taken)), -(-len(taken) // BATCH)) if len(taken) else ():
                    yield taken[chosen], scored[chosen]
            if few and total:
                taken, scored = map(np.concatenate, zip(*few))
                while step < steps:
                    chosen = rng.integers(0, total, BATCH)
                    yield taken[chosen], scored[chosen]

        for taken, scored in batches():
            step += 1
            for k, slope in self.gradient(taken, scored).items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope**2 - second[k])
                self.weights[k] -= (rate / (1 - 0.9**step) * first[k] / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return total
