"""A small gated recurrent network over word slots, in numpy.

The network reads one slot per word and predicts the next one in two steps:
first its class, then the member of the class (a class-factored softmax), so a
prediction costs the number of classes plus the size of one class instead of
the whole vocabulary. Many texts run side by side in lanes. Windows of a fixed
length bound the memory: the state is carried from one window to the next,
while gradients stay inside theirs (truncated backpropagation through time).
"""

from __future__ import annotations

import heapq

import numpy as np

STATE = 24
MEMBERS = 32  #: slots per class; slot s is member s % MEMBERS of class s // MEMBERS
WINDOW = 32
LANES = 256

Weights = dict[str, np.ndarray]


def new_weights(slot_counts: np.ndarray, seed: int = 5) -> Weights:
    """Weights that predict every slot at its overall frequency, with small random connections to learn from."""
    rng = np.random.default_rng(seed)
    mass = (slot_counts + 0.5).reshape(-1, MEMBERS)
    random = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    return {
        "read": random(len(slot_counts), 3 * STATE),  # what a slot adds to the two gates and the new state
        "carry": random(STATE, 3 * STATE),
        "gates": np.zeros(3 * STATE, np.float32),
        "class": random(STATE, len(mass)) / 4,
        "class_bias": np.log(mass.sum(1) / mass.sum()).astype(np.float32),
        "member": random(len(mass), STATE, MEMBERS) / 4,
        "member_bias": np.log(mass / mass.sum(1, keepdims=True)).astype(np.float32),
    }


def _parts(x: np.ndarray) -> np.ndarray:
    """The columns of the reset gate, the keep gate and the new state as three arrays, each without gaps in memory."""
    return np.ascontiguousarray(np.moveaxis(x.reshape(*x.shape[:-1], 3, STATE), -2, 0))


def _step(carry: np.ndarray, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state of each lane, then the two gates, the new state and what was carried to it."""
    carried = state @ carry
    gates = inputs[:2] + carried[:2]
    gates *= 0.5  # the logistic function as a hyperbolic tangent
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    new = gates[0] * carried[2]
    new += inputs[2]
    np.tanh(new, out=new)
    following = state - new
    following *= gates[1]
    following += new
    return following, gates, new, carried[2]


def _choose(scores: np.ndarray, chosen: np.ndarray, learn: bool) -> np.ndarray:
    """Log-probability of the chosen row in each column of scores; with ``learn``, these become the loss gradient.

    Choices are rows, so maxima and sums run over whole rows at once.
    """
    columns = np.arange(len(chosen))
    scores -= scores.max(0)
    found = scores[chosen, columns]
    np.exp(scores, out=scores)
    total = scores.sum(0)
    found -= np.log(total)
    if learn:
        scores /= total
        scores[chosen, columns] -= 1
    return found


def _outputs(w: Weights, states: np.ndarray, slots: np.ndarray, grads: Weights | None = None):
    """Log-probability of each slot given its state; with ``grads``, also the loss gradient at the states."""
    learn = grads is not None
    slots = slots.astype(np.int16)
    order = np.argsort(slots, kind="stable")
    states, slots = states.take(order, 0), slots[order]
    classes, members = slots // MEMBERS, slots % MEMBERS
    scores = w["class"].T @ states.T + w["class_bias"][:, None]
    found, back = _choose(scores, classes, learn), None
    if learn:
        grads["class"] += (scores @ states).T
        grads["class_bias"] += scores.sum(1)
        back = scores.T @ w["class"].T
    bounds = np.searchsorted(classes, np.arange(len(w["member"]) + 1, dtype=np.int16))
    for c in np.flatnonzero(np.diff(bounds)):
        at = slice(bounds[c], bounds[c + 1])
        scores = w["member"][c].T @ states[at].T + w["member_bias"][c][:, None]
        found[at] += _choose(scores, members[at], learn)
        if learn:
            grads["member"][c] += (scores @ states[at]).T
            grads["member_bias"][c] += scores.sum(1)
            back[at] += scores.T @ w["member"][c].T
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return found[places], back.take(places, 0) if learn else None


class Lanes:
    """Texts of slots laid end to end in up to ``LANES`` lanes of similar length, the longest lane first."""

    def __init__(self, slots: np.ndarray, first: np.ndarray):
        lengths = np.diff(first)
        texts = np.flatnonzero(lengths)[np.argsort(-lengths[lengths > 0], kind="stable")]
        lanes: list[list[int]] = [[] for _ in range(min(LANES, len(texts)))]
        heap = [(0, i) for i in range(len(lanes))]
        for text in texts:
            filled, lane = heapq.heappop(heap)
            lanes[lane].append(text)
            heapq.heappush(heap, (filled + int(lengths[text]), lane))
        total = dict((lane, filled) for filled, lane in heap)
        order = sorted(total, key=total.get, reverse=True)
        self.texts = np.array([t for lane in order for t in lanes[lane]], np.int64)
        self.lengths = np.array([total[lane] for lane in order], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        sizes = lengths[self.texts]
        #: where each text begins in the lanes, in the order of ``texts``
        self.begins = np.cumsum(sizes) - sizes
        moved = np.repeat(first[self.texts] - self.begins, sizes) + np.arange(sizes.sum())
        self.slots = slots[moved]
        self.fresh = np.zeros(len(self.slots), bool)
        self.fresh[self.begins] = True

    def windows(self):
        """Places of the next words of all lanes that go on, a window at a time, and which of them are real."""
        for t in range(0, int(self.lengths.max(initial=0)), WINDOW):
            going = int(np.searchsorted(-self.lengths, -t, "left"))
            steps = t + np.arange(min(WINDOW, int(self.lengths[0]) - t))[:, None]
            real = steps < self.lengths[:going]
            yield np.where(real, self.starts[:going] + steps, self.starts[:going]), real


def _before(lanes: Lanes, at: np.ndarray, end_slot: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The slot read at each step, which is the end mark where a text begins, and for each step the lanes where one does."""
    fresh = lanes.fresh[at]
    return np.where(fresh, end_slot, lanes.slots[at - 1]), [np.flatnonzero(f) for f in fresh]


def log_likelihoods(w: Weights, slots: np.ndarray, first: np.ndarray, end_slot: int) -> np.ndarray:
    """Natural log-probability of each whole text; text i is slots[first[i]:first[i + 1]]."""
    lanes = Lanes(slots, first)
    found = np.zeros(len(lanes.slots))
    state = np.zeros((len(lanes.lengths), STATE), np.float32)
    read, carry = _parts(w["read"] + w["gates"]), _parts(w["carry"])
    places, reached, waiting = [], [], 0  # windows of few lanes wait for others, as each look at the outputs has a fixed cost
    for at, real in lanes.windows():
        state = state[: at.shape[1]]
        before, begun = _before(lanes, at, end_slot)
        inputs = read.take(before, 1)
        states = np.empty((*at.shape, STATE), np.float32)
        for t in range(len(at)):
            state[begun[t]] = 0
            state = states[t] = _step(carry, inputs[:, t], state)[0]
        places.append(at[real])
        reached.append(states[real])
        waiting += len(places[-1])
        if waiting >= LANES * WINDOW or at[0, 0] + WINDOW >= lanes.lengths[0]:
            done = np.concatenate(places)
            found[done] = _outputs(w, np.concatenate(reached), lanes.slots[done])[0]
            places, reached, waiting = [], [], 0
    totals = np.zeros(len(first) - 1)
    if len(lanes.texts):
        totals[lanes.texts] = np.add.reduceat(found, lanes.begins)
    return totals


def train(w: Weights, slots: np.ndarray, first: np.ndarray, end_slot: int, rate: float = 0.01) -> Weights:
    """One pass of truncated backpropagation with Adam over the texts; returns new weights."""
    w = {k: v.copy() for k, v in w.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    turn = 0
    lanes = Lanes(slots, first)
    state = np.zeros((len(lanes.lengths), STATE), np.float32)
    for at, real in lanes.windows():
        state = state[: at.shape[1]]
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        before, begun = _before(lanes, at, end_slot)
        carry = _parts(w["carry"])
        inputs = _parts(w["read"] + w["gates"]).take(before, 1)
        states = np.empty((*at.shape, STATE), np.float32)
        kept = []
        for t in range(len(at)):
            state[begun[t]] = 0
            old, (state, *parts) = state, _step(carry, inputs[:, t], state)
            states[t] = state
            kept.append((old, *parts))
        back = np.zeros_like(states)
        back[real] = _outputs(w, states[real], lanes.slots[at[real]], grads)[1]
        later = np.zeros_like(state)
        error, carry_error = np.empty_like(inputs), np.zeros_like(carry)
        for t in reversed(range(len(at))):
            old, gates, new, carried = kept[t]
            reset, keep = gates
            slopes = gates * (1 - gates)
            d = back[t] + later
            d_reset, d_keep, d_new = error[:, t]
            np.multiply(d * (1 - keep), 1 - new * new, out=d_new)
            np.multiply(d * (old - new), slopes[1], out=d_keep)
            np.multiply(d_new * carried, slopes[0], out=d_reset)
            through = error[:, t].copy()
            through[2] *= reset
            carry_error += old.T @ through
            later = d * keep + (through @ carry.transpose(0, 2, 1)).sum(0)
            later[begun[t]] = 0
        grads["carry"] += np.concatenate(carry_error, 1)
        flat = np.concatenate(error.reshape(3, -1, STATE), 1)
        grads["gates"] += flat.sum(0)
        order = np.argsort(before.astype(np.int16), axis=None, kind="stable")
        read, begins = np.unique(before.ravel()[order], return_index=True)
        grads["read"][read] += np.add.reduceat(flat[order], begins)

        turn += 1
        for k, g in grads.items():
            g /= max(int(real.sum()), 1)
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] -= rate * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(square[k] / (1 - 0.99**turn)) + 1e-6)
    return w
