"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Every ``class_size`` consecutive symbol ids form a class, and a symbol's probability is
P(class) * P(symbol | class). Texts are packed into parallel batch slots and processed one window
of steps at a time. The hidden state carries over between windows and is reset after each ``END``.
"""

import heapq
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from keelgap.llm import arrays
from keelgap.llm.training import Adam, Weights, sigmoid, softmax, sum_by_row

END = 0

_SYMBOLS_PER_BATCH = 4096
# Short streams use a smaller batch size so that an epoch still has about this many updates.
_MIN_UPDATES = 64


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. Backpropagation is truncated to at most ``window`` steps."""

    embedding: int = 16
    hidden: int = 16
    classes: int = 48
    class_size: int = 48
    window: int = 16


class ForwardCache(NamedTuple):
    """Activations cached for the backward pass, each shaped (steps, units, batch).

    Attributes:
        before: Hidden state entering each step.
        gates: Reset and update gates, stacked in that order.
        recalled: Recurrent term of the candidate state, before the reset gate is applied.
        proposed: Candidate hidden state.
        after: Hidden state produced by each step.
    """

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposed: np.ndarray
    after: np.ndarray


def initialise_weights(
    shape: Architecture, frequencies: np.ndarray, seed: int
) -> Weights:
    """Return random weights, with output biases set to match the unigram ``frequencies``."""
    rng = np.random.default_rng(seed)
    freq_by_class = frequencies.reshape(-1, shape.class_size)
    gate_bias = np.repeat(
        [0.0, 1.0, 0.0], shape.hidden
    )  # Bias the update gate to retain state.
    weights = {
        "embedding": rng.normal(0, 0.1, (len(frequencies), shape.embedding)),
        "input": rng.normal(
            0, shape.embedding**-0.5, (3 * shape.hidden, shape.embedding)
        ),
        "recurrent": rng.normal(
            0, 0.5 * shape.hidden**-0.5, (3 * shape.hidden, shape.hidden)
        ),
        "bias": gate_bias[:, None],
        "class": rng.normal(0, 0.05, (len(freq_by_class), shape.hidden + 1)),
        "member": rng.normal(0, 0.05, (*freq_by_class.shape, shape.hidden + 1)),
    }
    # A constant 1 is appended to the state, so the last column of each output layer is its bias.
    weights["class"][:, -1] = np.log(freq_by_class.sum(axis=1) / frequencies.sum())
    weights["member"][:, :, -1] = np.log(
        freq_by_class / freq_by_class.sum(axis=1, keepdims=True)
    )
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, inputs: np.ndarray, state: np.ndarray) -> ForwardCache:
    """Run the forward pass on ``inputs`` (steps, batch), starting from ``state`` (units, batch)."""
    hidden = len(state)
    input_projs = weights["input"] @ weights["embedding"].take(
        inputs, axis=0
    ).transpose(0, 2, 1)
    input_projs += weights["bias"]
    state_masks = (inputs != END).astype(state.dtype)
    steps = []
    for input_proj, mask in zip(input_projs, state_masks, strict=True):
        prev_state = state * mask
        recurrent = weights["recurrent"] @ prev_state
        gates = sigmoid(input_proj[:-hidden] + recurrent[:-hidden])
        state_proj = recurrent[-hidden:]
        candidate = np.tanh(input_proj[-hidden:] + gates[:hidden] * state_proj)
        state = candidate + gates[hidden:] * (prev_state - candidate)
        steps.append((prev_state, gates, state_proj, candidate, state))
    return ForwardCache(*map(np.array, zip(*steps, strict=True)))


class HierarchicalSoftmax:
    """Class and within-class softmaxes for a window, the latter only for each target's class."""

    def __init__(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> None:
        self._weights = weights
        self._shape = targets.shape
        classes, members = np.divmod(targets.ravel(), weights["member"].shape[1])
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        self._each = np.arange(len(order))
        self._unsort = np.empty_like(order)
        self._unsort[order] = self._each
        self._classes = classes[order]
        self._members = members[order]
        bounds = [*arrays.find_run_starts(self._classes).tolist(), len(order)]
        self._groups = [
            (self._classes[start], slice(start, end)) for start, end in pairwise(bounds)
        ]

        augmented = np.ones((*targets.shape, states.shape[1] + 1), states.dtype)
        augmented[:, :, :-1] = states.transpose(0, 2, 1)
        self._states = augmented.reshape(len(order), -1).take(order, axis=0)
        self._of_class = softmax(weights["class"] @ self._states.T, axis=0)
        logits = [
            weights["member"][class_id] @ self._states[rows].T
            for class_id, rows in self._groups
        ]
        self._of_member = softmax(np.concatenate(logits, axis=1), axis=0)

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log-probability of each target, shaped (steps, batch)."""
        probs = self._of_class[self._classes, self._each].astype(np.float64)
        probs *= self._of_member[self._members, self._each]
        return np.log(np.maximum(probs, 1e-300))[self._unsort].reshape(self._shape)

    def backward(self) -> tuple[np.ndarray, Weights]:
        """Return the gradients of the summed loss with respect to the states and output weights.

        Call this last, as it overwrites the cached probabilities in place.
        """
        d_class = self._of_class
        d_member = self._of_member
        d_class[self._classes, self._each] -= 1
        d_member[self._members, self._each] -= 1
        grads = {"class": d_class @ self._states}
        grads["member"] = np.zeros_like(self._weights["member"])
        d_state = d_class.T @ self._weights["class"]
        for class_id, rows in self._groups:
            grads["member"][class_id] = d_member[:, rows] @ self._states[rows]
            d_state[rows] += d_member[:, rows].T @ self._weights["member"][class_id]
        d_state = d_state.take(self._unsort, axis=0).reshape(*self._shape, -1)
        return np.ascontiguousarray(d_state[:, :, :-1].transpose(0, 2, 1)), grads


def gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return a window's mean-loss gradients, truncated at its first step, and its final state."""
    hidden = len(state)
    cache = forward(weights, inputs, state)
    d_output, grads = HierarchicalSoftmax(weights, cache.after, targets).backward()
    state_masks = (inputs != END).astype(state.dtype)
    d_input_proj, d_recurrent = np.empty(
        (2, len(inputs), 3 * hidden, state.shape[1]), state.dtype
    )
    d_next = np.zeros_like(state)
    for step in reversed(range(len(inputs))):
        prev_state, gates, state_proj, candidate, _ = (values[step] for values in cache)
        d_state = d_output[step] + d_next
        d_direct = d_state * gates[hidden:]
        d_candidate = (d_state - d_direct) * (1 - candidate * candidate)
        d_gates = np.concatenate(
            [d_candidate * state_proj, d_state * (prev_state - candidate)]
        )
        d_input_proj[step, :-hidden] = d_recurrent[step, :-hidden] = (
            d_gates * gates * (1 - gates)
        )
        d_input_proj[step, -hidden:] = d_candidate
        d_recurrent[step, -hidden:] = d_candidate * gates[:hidden]
        d_next = (d_direct + weights["recurrent"].T @ d_recurrent[step]) * state_masks[
            step
        ]

    d_embedded = (
        (weights["input"].T @ d_input_proj).transpose(1, 0, 2).reshape(-1, inputs.size)
    )
    grads |= {
        "embedding": sum_by_row(inputs.ravel(), d_embedded, len(weights["embedding"])),
        "input": (d_input_proj @ weights["embedding"].take(inputs, axis=0)).sum(axis=0),
        "recurrent": (d_recurrent @ cache.before.transpose(0, 2, 1)).sum(axis=0),
        "bias": d_input_proj.sum(axis=0).sum(axis=1, keepdims=True),
    }
    return {name: grad / inputs.size for name, grad in grads.items()}, cache.after[-1]


def train_epoch(
    weights: Weights, optimiser: Adam, stream: np.ndarray, window: int, rate: float
) -> None:
    """Run one epoch of truncated backpropagation over a stream of ``END``-terminated texts."""
    batch_size = max(1, min(len(stream) // _MIN_UPDATES, _SYMBOLS_PER_BATCH) // window)
    n_steps = -(-len(stream) // batch_size)
    # Pad the last batch slot by wrapping around to the start of the stream.
    inputs, targets = (
        np.resize(np.roll(stream, shift), (batch_size, n_steps)).T for shift in (1, 0)
    )
    state = _zero_state(weights, batch_size)
    for start in range(0, n_steps, window):
        steps = slice(start, start + window)
        grads, state = gradients(
            weights, inputs[steps].astype(np.intp, "C"), targets[steps], state
        )
        optimiser.step(grads, rate)


def log_likelihoods(
    weights: Weights, stream: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the natural log-probability of each ``END``-terminated text in a stream."""
    slots, offsets = _pack_sequences(lengths)
    indices = (arrays.concat_ranges(offsets, lengths), slots.repeat(lengths))
    packed = np.full(
        ((offsets + lengths).max() + 1, slots.max() + 1), END, stream.dtype
    )
    inputs, targets = packed[:-1], packed[1:]
    targets[indices] = stream

    scores = np.empty(targets.shape)
    state = _zero_state(weights, packed.shape[1])
    window = max(1, _SYMBOLS_PER_BATCH // packed.shape[1])
    for start in range(0, len(targets), window):
        steps = slice(start, start + window)
        states = forward(weights, inputs[steps], state).after
        scores[steps], state = (
            HierarchicalSoftmax(weights, states, targets[steps]).log_likelihoods(),
            states[-1],
        )
    return np.add.reduceat(scores[indices], arrays.lengths_to_offsets(lengths)[:-1])


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch slot and start offset of each sequence.

    Sequences are packed greedily, longest first, into the least-filled slot.
    """
    slot_heap = [(0, slot) for slot in range(min(lengths.sum() // lengths.max(), 512))]
    slots, offsets = np.empty((2, len(lengths)), np.int32)
    for seq_idx in np.argsort(-lengths, kind="stable").tolist():
        offsets[seq_idx], slots[seq_idx] = end, slot = slot_heap[0]
        heapq.heapreplace(slot_heap, (end + int(lengths[seq_idx]), slot))
    return slots, offsets


def _zero_state(weights: Weights, batch_size: int) -> np.ndarray:
    return np.zeros(
        (weights["recurrent"].shape[1], batch_size), weights["recurrent"].dtype
    )
