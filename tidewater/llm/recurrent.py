"""A gated recurrent network over word classes, trained and run with numpy.

Texts are streams of classes in which class 0 ends a text. Many streams run
side by side, one step of all of them at a time. The state goes on from window
to window, so a text's probability depends on all of it, and is cleared when a
new text begins.

The output is factored: the network predicts a group of classes first, then the
class within its group, so a token needs two small softmaxes instead of one
over all classes.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

import numpy as np

END = 0
HIDDEN = 32
GROUP = 12  # classes in a group
WINDOW = 32
TRAINED_STREAMS = 128
RATE = 0.004


@dataclass
class Network:
    """Weights: what a class gives to the gates, the state to the gates, to the next group, and to the class within it."""

    inputs: np.ndarray  # classes x 3 hidden
    recurrent: np.ndarray  # hidden x 3 hidden
    outputs: np.ndarray  # hidden x classes
    bias: np.ndarray  # classes
    group_outputs: np.ndarray  # hidden x groups
    group_bias: np.ndarray  # groups

    @classmethod
    def new(cls, class_shares: np.ndarray) -> Network:
        """Before training it predicts each class by its share, whatever came before."""
        draw, classes = np.random.default_rng(1), len(class_shares)
        normal = lambda *shape: draw.normal(0, 0.15, shape).astype(np.float32)
        log = lambda shares: np.log(np.maximum(shares, 1e-9)).astype(np.float32)
        zeros = lambda n: np.zeros((HIDDEN, n), np.float32)
        of_groups = np.add.reduceat(class_shares, np.arange(0, classes, GROUP))
        return cls(normal(classes, 3 * HIDDEN), normal(HIDDEN, 3 * HIDDEN), zeros(classes), log(class_shares), zeros(len(of_groups)), log(of_groups))

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in vars(self).values()])

    def with_weights(self, flat: np.ndarray) -> Network:
        cuts = np.cumsum([w.size for w in vars(self).values()])[:-1]
        return replace(self, **{k: part.reshape(w.shape).astype(np.float32) for (k, w), part in zip(vars(self).items(), np.split(flat, cuts))})


def side_by_side(stream: np.ndarray, ends: np.ndarray, streams: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal the texts of a stream into columns of about equal length, the longest texts first.

    ``stream`` starts with END and each text ends with it; ``ends`` are the
    places of those. Returns the columns' classes (one more row than steps)
    and, for each token of the stream, its place among the columns' targets.
    """
    size = np.diff(ends, prepend=0)
    column, first = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
    filled = [(0, k) for k in range(min(streams, len(size)))]
    for text in np.argsort(-size, kind="stable").tolist():
        first[text], column[text] = length, k = filled[0]
        heapq.heapreplace(filled, (length + int(size[text]), k))
    text = np.repeat(np.arange(len(size)), size)
    step = np.arange(len(stream) - 1) + (first - (ends - size))[text]
    classes = np.full((max(filled)[0] + 1, len(filled)), END, stream.dtype)
    classes[step + 1, column[text]] = stream[1:]
    return classes, step * len(filled) + column[text]


def cut_evenly(stream: np.ndarray, streams: int) -> np.ndarray:
    """The stream in columns of equal length, to learn from; a column may begin within a text."""
    length = -(-(len(stream) - 1) // streams)
    padded = np.full(length * streams + 1, END, stream.dtype)
    padded[: len(stream)] = stream
    return np.concatenate((padded[:-1].reshape(streams, length).T, padded[length::length][None]))


def _by_gate(weights: np.ndarray) -> np.ndarray:
    """Weights of the three gates one after the other, so that each gate's numbers lie together in memory."""
    return np.ascontiguousarray(weights.reshape(len(weights), 3, HIDDEN).transpose(1, 0, 2))


def _step(gates: np.ndarray, state: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state and what led to it; ``gates`` and ``recurrent`` are by gate."""
    from_state = np.matmul(state, recurrent)
    both = gates[:2] + from_state[:2]
    both *= 0.5
    np.tanh(both, out=both)
    both += 1
    both *= 0.5
    keep, reset = both
    new = reset * from_state[2]
    new += gates[2]
    np.tanh(new, out=new)
    after = state - new
    after *= keep
    after += new
    return after, keep, reset, new, from_state[2]


def _softmax_errors(hidden: np.ndarray, outputs: np.ndarray, bias: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of the targets, and the softmax less 1 at each target."""
    logits = hidden @ outputs
    logits += bias
    logits -= np.ascontiguousarray(logits.T).max(axis=0)[:, None]  # many times faster than along short rows
    at = np.arange(len(target)) * logits.shape[1] + target
    found = logits.ravel()[at]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], logits.dtype)
    logits /= total[:, None]
    logits.ravel()[at] -= 1
    return found - np.log(total), logits


def _by_group(target: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Places of the targets in order of their groups, and (group, first, end) of each group among them."""
    group = target // GROUP
    order = np.argsort(group.astype(np.int16), kind="stable")
    cuts = np.searchsorted(group[order], np.arange(int(group.max(initial=0)) + 2))
    return order, [(g, a, b) for g, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if a < b]


def log_probabilities(net: Network, classes: np.ndarray) -> np.ndarray:
    """Natural log probability of each class after those above it in its column."""
    steps, width = len(classes) - 1, classes.shape[1]
    state, found = np.zeros((width, HIDDEN), np.float32), np.empty((steps, width), np.float32)
    inputs, recurrent = _by_gate(net.inputs), _by_gate(net.recurrent)
    for low in range(0, steps, WINDOW):
        read, target = classes[low : min(low + WINDOW, steps)], classes[low + 1 : low + WINDOW + 1].ravel()
        gates, states = inputs.take(read, axis=1), np.empty((len(read), width, HIDDEN), np.float32)
        fresh = read == END
        for k in range(len(read)):
            if fresh[k].any():
                state[fresh[k]] = 0
            state = states[k] = _step(gates[:, k], state, recurrent)[0]
        hidden = states.reshape(-1, HIDDEN)
        likely = _softmax_errors(hidden, net.group_outputs, net.group_bias, target // GROUP)[0]
        order, groups = _by_group(target)
        hidden, target = hidden[order], target[order]
        for g, a, b in groups:
            own = slice(g * GROUP, (g + 1) * GROUP)
            likely[order[a:b]] += _softmax_errors(hidden[a:b], net.outputs[:, own], net.bias[own], target[a:b] - g * GROUP)[0]
        found[low : low + len(read)] = likely.reshape(len(read), width)
    return found


def _gradients(net: Network, classes: np.ndarray, state: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Gradients of the mean loss over one window, back to its first step only, and the state after it."""
    read, target = classes[:-1], classes[1:].ravel()
    recurrent = _by_gate(net.recurrent)
    gates, past, states = _by_gate(net.inputs).take(read, axis=1), [], []
    for k in range(len(read)):
        going_on = (read[k] != END)[:, None].astype(np.float32)
        before = state * going_on
        state, keep, reset, new, from_state = _step(gates[:, k], before, recurrent)
        past.append((going_on, before, keep, reset, new, from_state))
        states.append(state)
    hidden, scale = np.concatenate(states), np.float32(1 / len(target))
    error = _softmax_errors(hidden, net.group_outputs, net.group_bias, target // GROUP)[1]
    to_hidden, to_groups, to_group_bias = error @ net.group_outputs.T, hidden.T @ error, error.sum(axis=0)
    order, groups = _by_group(target)
    sorted_hidden, sorted_target, down_to = hidden[order], target[order], np.empty_like(hidden)
    to_outputs, to_bias = np.zeros_like(net.outputs), np.zeros_like(net.bias)
    for g, a, b in groups:
        own = slice(g * GROUP, (g + 1) * GROUP)
        error = _softmax_errors(sorted_hidden[a:b], net.outputs[:, own], net.bias[own], sorted_target[a:b] - g * GROUP)[1]
        np.matmul(error, net.outputs[:, own].T, out=down_to[a:b])
        to_outputs[:, own], to_bias[own] = sorted_hidden[a:b].T @ error, error.sum(axis=0)
    to_hidden[order] += down_to
    to_hidden = to_hidden.reshape(len(read), -1, HIDDEN)
    to_gates, to_state, later = np.empty((*read.shape, 3 * HIDDEN), np.float32), np.empty((*read.shape, 3 * HIDDEN), np.float32), 0
    back = np.ascontiguousarray(net.recurrent.T)
    for k in reversed(range(len(read))):
        going_on, before, keep, reset, new, from_state = past[k]
        down = to_hidden[k] + later
        closed = 1 - keep
        d_new = down * closed
        d_keep = d_new * keep
        d_keep *= before - new
        d_new *= 1 - new * new
        d_reset = d_new * reset
        to_state[k, :, 2 * HIDDEN :] = d_reset
        d_reset *= from_state
        d_reset *= 1 - reset
        to_gates[k, :, :HIDDEN], to_gates[k, :, HIDDEN : 2 * HIDDEN], to_gates[k, :, 2 * HIDDEN :] = d_keep, d_reset, d_new
        to_state[k, :, : 2 * HIDDEN] = to_gates[k, :, : 2 * HIDDEN]
        later = to_state[k] @ back
        later += down * keep
        later *= going_on
    to_recurrent = np.concatenate([p[1] for p in past]).T @ to_state.reshape(len(target), -1)
    order = np.argsort(read.ravel(), kind="stable")
    ordered = read.ravel()[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    to_inputs = np.zeros_like(net.inputs)
    to_inputs[ordered[first]] = np.add.reduceat(to_gates.reshape(len(target), -1)[order], first, axis=0)
    return [g * scale for g in (to_inputs, to_recurrent, to_outputs, to_bias, to_groups, to_group_bias)], state


class Trainer:
    """Truncated backpropagation through time, with Adam's step sizes."""

    def __init__(self, net: Network) -> None:
        self.net, self.turn = net, 0
        self.mean = [np.zeros_like(w) for w in vars(net).values()]
        self.square = [np.zeros_like(w) for w in vars(net).values()]

    def learn(self, stream: np.ndarray) -> None:
        """One pass over the texts of a stream."""
        classes = cut_evenly(stream, min(TRAINED_STREAMS, len(stream) - 1))
        state = np.zeros((classes.shape[1], HIDDEN), np.float32)
        for low in range(0, len(classes) - 1, WINDOW):
            gradients, state = _gradients(self.net, classes[low : low + WINDOW + 1], state)
            self.turn += 1
            for weights, g, mean, square in zip(vars(self.net).values(), gradients, self.mean, self.square):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                weights -= RATE * (mean / (1 - 0.9**self.turn)) / (np.sqrt(square / (1 - 0.99**self.turn)) + 1e-8)
