"""A gated recurrent language model in numpy.

A state of ``STATE`` numbers is updated by every token through an update and a
reset gate.  It predicts the next token in two steps, a softmax over classes and
one over the words of the class, so a token costs a small part of the vocabulary.
Texts run side by side in lanes; the state is carried from window to window, and
training propagates errors back through one window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np

STATE = 16
CLASSES, CLASS_WORDS = 32, 64
WORDS = CLASSES * CLASS_WORDS
RARE = WORDS  # stands for all other words and is a class of its own
LANES, WINDOW = 512, 16
LEARNING_RATE = 0.2
NEVER = np.float32(-20)
# Weights stay below this and the states below one, so no exponential overflows.
LARGEST = 2.5
BIASES = 4, 6  # places of the biases among the arrays


@dataclass
class Network:
    """The weights; ``inputs`` holds what each token adds to the reset gate, the update gate and the new state."""

    inputs: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def copy(self) -> Network:
        return Network(*(a.copy() for a in self.arrays()))

    def like(self, value: float) -> Network:
        """One number for each weight."""
        return Network(*(np.full_like(a, value) for a in self.arrays()))


def first_network(counts: np.ndarray, rare: float, seed: int = 0) -> Network:
    """A network that predicts words by their counts alone; ``rare`` counts all words without a number."""
    rng = np.random.default_rng(seed)

    def small(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    full = np.zeros(WORDS)
    full[:len(counts)] = counts
    full = full.reshape(CLASSES, CLASS_WORDS)
    sums = np.append(full.sum(axis=1), rare)
    with np.errstate(divide="ignore"):
        class_bias = np.maximum(np.log(sums / sums.sum()), NEVER)
        word_bias = np.maximum(np.log(full / np.maximum(sums[:-1, None], 1)), NEVER)
    return Network(small(WORDS + 1, 3 * STATE), small(STATE, 2 * STATE), small(STATE, STATE),
                   np.zeros((STATE, CLASSES + 1), np.float32), class_bias.astype(np.float32),
                   np.zeros((CLASSES, STATE, CLASS_WORDS), np.float32), word_bias.astype(np.float32))


@dataclass
class Window:
    """Tokens by (step, lane): their texts' numbers (-1 past a lane's end) and whether a text starts there."""

    tokens: np.ndarray
    texts: np.ndarray
    starts: np.ndarray


def windows(tokens: np.ndarray, bounds: np.ndarray) -> Iterator[Window]:
    """Deal texts to lanes of about equal length and cut these into windows.

    Text i owns tokens[bounds[i]:bounds[i + 1]].  Lanes that end early drop out,
    so a very long text costs steps of one lane only.
    """
    sizes = np.diff(bounds)
    if not sizes.sum():
        return
    lanes = [(0, lane) for lane in range(int(min(LANES, max(1, 8 * sizes.sum() // sizes.max()))))]
    dealt: list[list[int]] = [[] for _ in lanes]
    for text in np.argsort(-sizes, kind="stable").tolist():
        size, lane = lanes[0]
        heapq.heapreplace(lanes, (size + int(sizes[text]), lane))
        dealt[lane].append(text)
    order = sorted(((size, lane) for size, lane in lanes if size), reverse=True)
    shape = len(order), -(-order[0][0] // WINDOW) * WINDOW
    mixed = np.random.default_rng(len(tokens))
    laid, texts, starts = np.full(shape, RARE, np.int32), np.full(shape, -1, np.int32), np.zeros(shape, bool)
    for row, (_, lane) in enumerate(order):
        at = 0
        # Long texts were dealt first; mixed up, all windows are alike.
        for text in mixed.permutation(dealt[lane]).tolist():
            end = at + int(sizes[text])
            laid[row, at:end], texts[row, at:end], starts[row, at:at + 1] = tokens[bounds[text]:bounds[text + 1]], text, end > at
            at = end
    longest = np.array([size for size, _ in order])
    for first in range(0, shape[1], WINDOW):
        cut = slice(0, int((longest > first).sum())), slice(first, first + WINDOW)
        yield Window(*(np.ascontiguousarray(a[cut].T) for a in (laid, texts, starts)))


def _squash(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class Trainer:
    """Scores windows in turn and, if told to, learns from each.

    ``squares`` sums up each weight's squared gradients so far.
    """

    def __init__(self, network: Network, squares: Network | None = None):
        self.network = network
        self.squares = squares
        self.pairs = list(zip(network.arrays(), squares.arrays())) if squares else []
        self.state = np.zeros((LANES, STATE), np.float32)

    def _step(self, which: int, at, gradient: np.ndarray, rate: float) -> None:
        """Adagrad: steps shrink where gradients were large before."""
        weights, squares = self.pairs[which]
        total = squares[at] + gradient * gradient
        squares[at] = total
        moved = weights[at] - rate * gradient / np.sqrt(total)
        weights[at] = moved if which in BIASES else np.maximum(np.minimum(moved, LARGEST), -LARGEST)

    def read(self, window: Window, rate: float = 0.0) -> np.ndarray:
        """Natural logarithm of every token's probability, by (step, lane); learns if ``rate`` is above zero."""
        net = self.network
        steps, lanes = window.tokens.shape
        state = self.state[:lanes]
        inputs = net.inputs[window.tokens]
        keep = (~window.starts).astype(np.float32)[:, :, None]
        before, gates, mixed, new = (np.empty((steps, lanes, n * STATE), np.float32) for n in (1, 2, 1, 1))
        for t in range(steps):
            state = np.multiply(state, keep[t], out=before[t])
            gate = np.matmul(state, net.gates, out=gates[t])
            gate += inputs[t, :, :2 * STATE]
            _squash(gate)
            reset = np.multiply(gate[:, :STATE], state, out=mixed[t])
            candidate = np.matmul(reset, net.candidate, out=new[t])
            candidate += inputs[t, :, 2 * STATE:]
            np.tanh(candidate, out=candidate)
            state = state + gate[:, STATE:] * (candidate - state)
        self.state[:lanes] = state

        used = np.flatnonzero(window.texts.ravel() >= 0)
        found = np.zeros(steps * lanes)
        found[used], errors = self._predict(before.reshape(-1, STATE)[used], window.tokens.ravel()[used], rate)
        if rate:
            wanted = np.zeros((steps * lanes, STATE), np.float32)
            wanted[used] = errors
            self._propagate(window, wanted.reshape(before.shape), keep, before, gates, mixed, new, rate)
        return found.reshape(steps, lanes)

    def _predict(self, states: np.ndarray, tokens: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities of the tokens after these states, and the error each state gets back."""
        net = self.network
        kinds = tokens // CLASS_WORDS
        places = np.arange(len(tokens))
        shares = states @ net.classes + net.class_bias
        chosen = shares[places, kinds]
        np.exp(shares, out=shares)
        sums = shares @ np.ones(CLASSES + 1, np.float32)
        found = (chosen - np.log(sums)).astype(np.float64)
        errors = np.zeros_like(states)
        if rate:
            shares /= sums[:, None]
            shares[places, kinds] -= 1
            errors = shares @ net.classes.T
            self._step(3, ..., states.T @ shares, rate)
            self._step(4, ..., np.ones(len(shares), np.float32) @ shares, rate)
        # Small numbers are sorted by counting.
        order = np.argsort(kinds.astype(np.int16), kind="stable")
        edges = np.searchsorted(kinds[order], np.arange(CLASSES + 1))
        used = np.flatnonzero(np.diff(edges))
        own, words = states[order], tokens[order] % CLASS_WORDS
        inside, back = np.zeros(len(order)), np.zeros_like(states)
        steps = np.empty((len(used), STATE, CLASS_WORDS), np.float32)
        bias_steps = np.empty((len(used), CLASS_WORDS), np.float32)
        ones = np.ones(max(len(order), CLASS_WORDS), np.float32)
        for i, kind in enumerate(used.tolist()):
            rows = slice(edges[kind], edges[kind + 1])
            shares = own[rows] @ net.words[kind]
            shares += net.word_bias[kind]
            places = np.arange(len(shares))
            chosen = shares[places, words[rows]]
            np.exp(shares, out=shares)
            sums = shares @ ones[:CLASS_WORDS]
            inside[rows] = chosen - np.log(sums)
            if rate:
                shares /= sums[:, None]
                shares[places, words[rows]] -= 1
                np.matmul(shares, net.words[kind].T, out=back[rows])
                np.matmul(own[rows].T, shares, out=steps[i])
                np.matmul(ones[rows], shares, out=bias_steps[i])
        found[order] += inside
        if rate:
            errors[order] += back
            self._step(5, used, steps, rate)
            self._step(6, used, bias_steps, rate)
        return found, errors

    def _propagate(self, window: Window, errors: np.ndarray, keep: np.ndarray, before: np.ndarray, gates: np.ndarray,
                   mixed: np.ndarray, new: np.ndarray, rate: float) -> None:
        """Send the errors of one window back through its steps."""
        net = self.network
        inputs = np.empty((*before.shape[:2], 3 * STATE), np.float32)
        resets, updates = (np.ascontiguousarray(gates[:, :, part]) for part in (slice(STATE), slice(STATE, None)))
        unreset, held, slope, change = 1 - resets, 1 - updates, 1 - new * new, new - before
        back = np.zeros_like(before[0])
        for t in reversed(range(len(before))):
            candidate = back * updates[t] * slope[t]
            through = candidate @ net.candidate.T
            inputs[t, :, :STATE] = through * before[t] * resets[t] * unreset[t]
            inputs[t, :, STATE:2 * STATE] = back * change[t] * updates[t] * held[t]
            inputs[t, :, 2 * STATE:] = candidate
            back = (back * held[t] + through * resets[t] + inputs[t, :, :2 * STATE] @ net.gates.T + errors[t]) * keep[t]
        flat = inputs.reshape(-1, 3 * STATE)
        order = np.argsort(window.tokens.ravel().astype(np.int16), kind="stable")
        tokens = window.tokens.ravel()[order]
        firsts = np.flatnonzero(np.diff(tokens, prepend=-1))
        self._step(0, tokens[firsts], np.add.reduceat(flat[order], firsts, axis=0), rate)
        self._step(1, ..., before.reshape(-1, STATE).T @ flat[:, :2 * STATE], rate)
        self._step(2, ..., mixed.reshape(-1, STATE).T @ flat[:, 2 * STATE:], rate)


def text_scores(network: Network, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural logarithm of each whole text's probability."""
    reader, scores = Trainer(network), np.zeros(len(bounds) - 1)
    for window in windows(tokens, bounds):
        found = reader.read(window)
        used = window.texts >= 0
        scores += np.bincount(window.texts[used], found[used], len(scores))
    return scores


def learn(trainer: Trainer, tokens: np.ndarray, bounds: np.ndarray, rate: float = LEARNING_RATE) -> None:
    """Train on whole texts, once.

    Windows at the end of a long text hold few others, so their steps are smaller.
    """
    for window in windows(tokens, bounds):
        trainer.read(window, rate * (window.texts >= 0).sum() / (LANES * WINDOW))
