"""A gated recurrent network with a class-factored output, in numpy.

It reads one symbol at a time and predicts the next: first its class, then, for classes of single
symbols, which of these it is. Symbols from ``classes * class_size`` on stand for a class of their
own each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Parameters = dict[str, np.ndarray]

# Sequences that advance together, and predictions made at a time, so that what a step works on
# stays in a core's cache. In all of it, a column stands for a sequence or a place.
TOGETHER, BLOCK, SORTED = 2_048, 1_024, 8_192


@dataclass(frozen=True)
class Shape:
    hidden: int = 24
    classes: int = 64
    class_size: int = 32
    single: int = 64

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size + self.single


class Network:
    """``start`` is the symbol before a sequence; the state is zero there."""

    def __init__(self, shape: Shape, start: int, parameters: Parameters | None = None):
        self.shape, self.start = shape, start
        dice, h = np.random.default_rng(1), shape.hidden
        sizes = {"input": (shape.symbols, 3 * h), "state": (h, 3 * h),
                 "to_class": (h, shape.classes + shape.single), "class_bias": (shape.classes + shape.single,),
                 "to_symbol": (shape.classes, h, shape.class_size),
                 "symbol_bias": (shape.classes, shape.class_size)}
        self.parameters = parameters or {
            name: dice.normal(scale=0.0 if "bias" in name else 0.1, size=size).astype(np.float32)
            for name, size in sizes.items()}
        self._squares = {name: np.full_like(x, 1e-6) for name, x in self.parameters.items()}

    def _step(self, state: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what learning needs: both gates, the proposal and its state part."""
        h = self.shape.hidden
        recalled = self.parameters["state"].T @ state
        gates = given[:2 * h] + recalled[:2 * h]
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        proposal = gates[h:] * recalled[2 * h:]
        proposal += given[2 * h:]
        np.tanh(proposal, out=proposal)
        after = state - proposal
        after *= gates[:h]
        after += proposal
        return after, gates, proposal, recalled[2 * h:]

    def log_likelihood(self, sequences: list[np.ndarray], window: int = 32) -> np.ndarray:
        """Natural log probability of each whole sequence."""
        sizes = np.array([*map(len, sequences)], np.int64)
        result, inputs = np.zeros(len(sizes)), np.ascontiguousarray(self.parameters["input"].T)
        order = np.argsort(-sizes, kind="stable")
        for first in range(0, len(order), TOGETHER):
            chosen = order[first:first + TOGETHER]
            result[chosen] = self._advance([sequences[i] for i in chosen], sizes[chosen], inputs, window)
        return result

    def _advance(self, sequences: list[np.ndarray], sizes: np.ndarray, inputs: np.ndarray,
                 window: int) -> np.ndarray:
        """All sequences advance together, the longest first, and their states are carried from
        window to window up to their own ends."""
        flat, starts = np.concatenate(sequences), np.cumsum(sizes) - sizes
        sums, state = np.zeros(len(sizes)), np.zeros((self.shape.hidden, len(sizes)), np.float32)
        before = np.full(len(sizes), self.start)
        for begin in range(0, int(sizes.max(initial=0)), window):
            states, targets, rows = [], [], []
            for place in range(begin, begin + window):
                active = int(np.searchsorted(-sizes, -place))  # those with more symbols than that
                if not active:
                    break
                state = self._step(state[:, :active], inputs.take(before[:active], axis=1))[0]
                before = flat[starts[:active] + place]
                states.append(state)
                targets.append(before)
                rows.append(np.arange(active))
            found = self._output(np.concatenate(states, 1), np.concatenate(targets))
            sums += np.bincount(np.concatenate(rows), found, minlength=len(sums))
        return sums

    def learn(self, stream: np.ndarray, lanes: int = 128, window: int = 32, rate: float = 0.1) -> None:
        """One pass over a stream of sequences that each end with ``start``, by backpropagation
        within windows; the state is carried from one to the next."""
        if len(stream) < 2 * lanes:
            lanes = 1
        # Lanes overlap by a few symbols where needed, so that each symbol is predicted in one.
        steps = -(-(len(stream) - 1) // lanes)
        starts = np.arange(lanes) * (len(stream) - 1 - steps) // max(1, lanes - 1)
        lanes_of = stream[starts[:, None] + np.arange(steps + 1)]
        state = np.zeros((self.shape.hidden, lanes), np.float32)
        for begin in range(0, steps, window):
            wanted = lanes_of[:, begin + 1:begin + window + 1]
            given = lanes_of[:, begin:begin + wanted.shape[1]]
            state = self._learn_window(state, given, wanted, rate)

    def _learn_window(self, state: np.ndarray, given: np.ndarray, wanted: np.ndarray,
                      rate: float) -> np.ndarray:
        h, p, (lanes, steps) = self.shape.hidden, self.parameters, given.shape
        symbols = given.T.reshape(-1)
        inputs = np.ascontiguousarray(p["input"][symbols].reshape(steps, lanes, -1).transpose(0, 2, 1))
        goes_on = (given.T != self.start).astype(np.float32)
        old, proposal, recalled = (np.empty((steps, h, lanes), np.float32) for _ in range(3))
        after, gates = np.empty((h, steps, lanes), np.float32), np.empty((steps, 2 * h, lanes), np.float32)
        for place in range(steps):
            np.multiply(state, goes_on[place], out=old[place])
            state, gates[place], proposal[place], recalled[place] = self._step(old[place], inputs[place])
            after[:, place] = state
        slopes = {name: np.zeros_like(x) for name, x in p.items() if name != "input"}
        from_output = self._output(after.reshape(h, -1), wanted.T.reshape(-1), slopes)
        from_output = np.ascontiguousarray(from_output.reshape(h, steps, lanes).transpose(1, 0, 2))

        # A step's slopes are that by its state, times what is known of all steps beforehand.
        keep, reset = gates[:, :h], gates[:, h:]
        to_proposal = (1 - keep) * (1 - proposal * proposal)
        to_states = np.stack([(old - proposal) * keep * (1 - keep),
                              to_proposal * recalled * reset * (1 - reset), to_proposal * reset], 1)
        back = np.zeros_like(state)
        for place in reversed(range(steps)):
            back += from_output[place]
            to_proposal[place] *= back
            to_states[place] *= back
            back *= keep[place]
            back += p["state"] @ to_states[place].reshape(3 * h, lanes)
            back *= goes_on[place]
        slopes["state"] = np.tensordot(old, to_states.reshape(steps, 3 * h, lanes), ((0, 2), (0, 2)))
        for name, slope in slopes.items():
            slope /= lanes
            self._squares[name] += slope * slope
            p[name] -= rate * slope / np.sqrt(self._squares[name])
        # Only the rows of symbols that were read have a slope.
        to_states[:, 2] = to_proposal
        rows = np.flatnonzero(np.bincount(symbols))
        slope = np.stack([np.bincount(symbols, x.reshape(-1))[rows] for x in
                          to_states.reshape(steps, 3 * h, lanes).transpose(1, 0, 2)], 1).astype(np.float32) / lanes
        squares = self._squares["input"][rows] + slope * slope
        self._squares["input"][rows] = squares
        p["input"][rows] -= rate * slope / np.sqrt(squares)
        return state

    def _output(self, states: np.ndarray, targets: np.ndarray, slopes: Parameters | None = None) -> np.ndarray:
        """Log probability of each target; with ``slopes``, adds the loss's slopes to these and
        returns that by the states."""
        s, p = self.shape, self.parameters
        listed = targets < s.classes * s.class_size
        classes = np.where(listed, targets // s.class_size, targets - s.classes * (s.class_size - 1))
        found = np.empty(len(targets))
        back = np.empty_like(states) if slopes else None
        for first in range(0, len(targets), BLOCK):
            own = slice(first, first + BLOCK)
            scores = p["to_class"].T @ states[:, own]
            scores += p["class_bias"][:, None]
            found[own] = _softmax(scores, classes[own], bool(slopes))
            if slopes:
                slopes["to_class"] += states[:, own] @ scores.T
                slopes["class_bias"] += scores.sum(1)
                back[:, own] = p["to_class"] @ scores
        # Targets of one class lie together, so that each class takes one product.
        order = np.argsort(np.where(listed, classes, s.classes).astype(np.int16), kind="stable")[:listed.sum()]
        for first in range(0, len(order), SORTED):
            self._symbols(states, targets, classes, order[first:first + SORTED], found, slopes, back)
        return back if slopes else found

    def _symbols(self, states: np.ndarray, targets: np.ndarray, classes: np.ndarray, rows: np.ndarray,
                 found: np.ndarray, slopes: Parameters | None, back: np.ndarray | None) -> None:
        """Adds what the choice within classes gives for ``rows``, which are ordered by class."""
        p, own, given = self.parameters, classes[rows], np.ascontiguousarray(states.take(rows, axis=1).T)
        firsts = np.flatnonzero(np.diff(own, prepend=-1))
        runs = [*zip(own[firsts].tolist(), firsts.tolist(), [*firsts[1:].tolist(), len(rows)], strict=True)]
        scores = np.empty((len(rows), self.shape.class_size), np.float32)
        for one, start, end in runs:
            np.matmul(given[start:end], p["to_symbol"][one], out=scores[start:end])
        scores += p["symbol_bias"][own]
        scores = np.ascontiguousarray(scores.T)
        found[rows] += _softmax(scores, targets[rows] % self.shape.class_size, bool(slopes))
        if slopes:
            scores, by_state = np.ascontiguousarray(scores.T), np.empty_like(given)
            for one, start, end in runs:
                error = scores[start:end]
                slopes["to_symbol"][one] += given[start:end].T @ error
                slopes["symbol_bias"][one] += error.sum(0)
                np.matmul(error, p["to_symbol"][one].T, out=by_state[start:end])
            back[:, rows] += by_state.T


def _softmax(scores: np.ndarray, targets: np.ndarray, slope: bool) -> np.ndarray:
    """Log probability of each column's target; with ``slope``, the scores become the slope of its
    negative by them."""
    columns = np.arange(len(targets))
    scores -= scores.max(0)
    found = scores[targets, columns]
    np.exp(scores, out=scores)
    sums = scores.sum(0)
    if slope:
        scores *= 1 / sums
        scores[targets, columns] -= 1
    return found - np.log(sums)
