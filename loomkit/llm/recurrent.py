"""A small gated recurrent language model in numpy.

The next word is predicted from the words before it: first its class, then the
word within the class, so that a prediction costs two short softmaxes.  Training
cuts the gradient after ``WINDOW`` words but carries the state on, and so does
scoring: a text's likelihood is that of the whole text, however long.

Arrays are laid out so that numpy works through long runs of memory: the gates
lie one after the other, not side by side, and softmaxes run down the columns.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 20
CLASSES = 32
VOCABULARY = 1024  # words with predictions of their own; all others share one entry
WINDOW = 32
LANES = 256
STEP = 0.03
FREQUENT = 8  # entries that stand in most places: the end, other words and the most frequent words
TOGETHER = 512  # texts of similar length scored side by side
END, OTHER = 0, 1  # entries of the end of a text and of all words outside the vocabulary


def _keep_freed_memory() -> None:
    """Have the C library reuse freed arrays up to this size, since getting fresh pages for each takes long."""
    np.empty(16 << 20, dtype=np.uint8)


def _gate_by_gate(side_by_side: np.ndarray) -> np.ndarray:
    """A view of columns for several gates, one gate after the other."""
    return side_by_side.reshape(len(side_by_side), -1, HIDDEN).swapaxes(0, 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Worked out in place."""
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _misses(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The loss gradient of each column's softmax, where row ``at`` came; ``x`` is overwritten."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x *= 1 / (LANES * x.sum(axis=0))
    x[at, np.arange(len(at))] -= 1 / LANES
    return x


def _log_chance(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The log chance of one row in each column; ``x`` is overwritten."""
    x -= x.max(axis=0)
    chosen = x[at, np.arange(len(at))]
    return chosen - np.log(sum(np.exp(x, out=x)))  # row by row, which rounds alike for any number of columns


class RecurrentModel:
    """Weights for entries ``0 .. VOCABULARY - 1``, started at the frequencies ``counts`` of the entries."""

    def __init__(self, counts: np.ndarray, seed: int = 11):
        rng = np.random.default_rng(seed)
        counts = np.pad(counts + 1.0, (0, VOCABULARY - len(counts)), constant_values=1e-3)
        by_frequency = np.argsort(-counts, kind="stable")
        size = VOCABULARY // CLASSES
        self.group, self.member = np.empty((2, VOCABULARY), dtype=np.int16)  # short numbers sort fastest
        self.group[by_frequency], self.member[by_frequency] = np.divmod(np.arange(VOCABULARY), size)
        spread = counts[by_frequency].reshape(CLASSES, size)

        def drawn(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.15, shape).astype(np.float32)

        self.weights = {
            # embedding and input weights in one: gates z, r and candidate
            "input": np.ascontiguousarray(_gate_by_gate(drawn(VOCABULARY, 3 * HIDDEN))),
            "gates": drawn(HIDDEN, 2 * HIDDEN),
            "candidate": drawn(HIDDEN, HIDDEN),
            "class": 0.1 * drawn(HIDDEN, CLASSES),
            "class_bias": np.log(spread.sum(axis=1) / spread.sum()).astype(np.float32),
            "word": 0.1 * drawn(CLASSES, HIDDEN, size),
            "word_bias": np.log(spread / spread.sum(axis=1, keepdims=True)).astype(np.float32),
        }

    def _next(self, state: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after one more entry, with what the gradient needs."""
        w = self.weights
        pushed = w["input"].take(entries, axis=1)
        gates, new = pushed[:2], pushed[2]
        gates += state @ _gate_by_gate(w["gates"])
        keep, reset = _sigmoid(gates)
        new += (reset * state) @ w["candidate"]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, gates, new

    def fit(self, entries: np.ndarray, step: float = STEP) -> None:
        """Learn once from texts in a row, each closed by ``END``."""
        width = (len(entries) - 1) // LANES
        if width < 1:
            return
        _keep_freed_memory()
        before = np.append(END, entries[:-1])[: width * LANES].reshape(LANES, width).T
        after = entries[: width * LANES].reshape(LANES, width).T
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        state = np.zeros((LANES, HIDDEN), dtype=np.float32)
        for updates, at in enumerate(range(0, width, WINDOW), 1):
            slopes, state = self._slopes(before[at : at + WINDOW], after[at : at + WINDOW], state)
            rate = np.float32(step / (1 - 0.9**updates) * np.sqrt(1 - 0.99**updates))
            for k, slope in slopes.items():  # Adam
                mean, square = moments[k]
                slope = np.clip(slope, -1, 1)
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                self.weights[k] -= rate * mean / (np.sqrt(square) + 1e-6)

    def flat(self) -> np.ndarray:
        """All weights in a row."""
        return np.concatenate([v.reshape(-1) for v in self.weights.values()])

    def put(self, flat: np.ndarray) -> None:
        """Take over all weights from a row as ``flat`` gives it."""
        ends = np.cumsum([v.size for v in self.weights.values()])
        for (k, v), part in zip(self.weights.items(), np.split(flat, ends[:-1])):
            self.weights[k] = part.reshape(v.shape).astype(np.float32)

    def _class_scores(self, states: np.ndarray) -> np.ndarray:
        """A column for each state."""
        found = self.weights["class"].T @ states.T
        found += self.weights["class_bias"][:, None]
        return found

    def _word_scores(self, states: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """A column for each state, for the words of its class; ``cuts`` tells where each class begins and ends."""
        w = self.weights
        found = np.empty((VOCABULARY // CLASSES, len(states)), dtype=np.float32)
        for c, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                np.add(w["word"][c].T @ states[a:b].T, w["word_bias"][c][:, None], out=found[:, a:b])
        return found

    def _slopes(self, before: np.ndarray, after: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """The loss gradient of one window (truncated backpropagation through time), and the state it ends in."""
        w, steps = self.weights, []
        states = np.empty((*before.shape, HIDDEN), dtype=np.float32)
        goes_on = (before != END)[:, :, None]
        within = goes_on.all(axis=(1, 2))
        for t, entries in enumerate(before):
            old = state if within[t] else state * goes_on[t]  # a new text starts without memory
            states[t], gates, new = self._next(old, entries)
            state = states[t]
            steps.append((old, gates, new))
        flat, target = states.reshape(-1, HIDDEN), after.reshape(-1)
        found = {k: np.zeros_like(v) for k, v in w.items()}

        group = self.group[target]
        by_class = _misses(self._class_scores(flat), group)
        found["class"], found["class_bias"] = (by_class @ flat).T, by_class.sum(axis=1)
        outer = by_class.T @ w["class"].T

        order = np.argsort(group, kind="stable")  # the words of one class together
        cuts, sorted_states = np.searchsorted(group[order], np.arange(CLASSES + 1)), flat.take(order, axis=0)
        by_word = _misses(self._word_scores(sorted_states, cuts), self.member[target[order]])
        inner = np.empty_like(flat)
        for c, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                part = by_word[:, a:b]
                found["word"][c], found["word_bias"][c] = (part @ sorted_states[a:b]).T, part.sum(axis=1)
                inner[a:b] = part.T @ w["word"][c].T
        back_in_place = np.empty_like(order)
        back_in_place[order] = np.arange(len(order))
        outer += inner.take(back_in_place, axis=0)

        outer, back = outer.reshape(states.shape), np.zeros_like(state)
        (keeping, resetting), by_gate = _gate_by_gate(w["gates"]), _gate_by_gate(found["gates"])
        pushed = np.empty((len(before), 3, *state.shape), dtype=np.float32)
        for t in range(len(steps) - 1, -1, -1):
            old, gates, new = steps[t]
            keep, reset = gates
            slope, gated, inner = back + outer[t], pushed[t, :2], pushed[t, 2]
            np.multiply(slope * (1 - keep), 1 - new * new, out=inner)
            through = inner @ w["candidate"].T
            np.multiply(slope, old - new, out=gated[0])
            np.multiply(through, old, out=gated[1])
            gated *= gates * (1 - gates)
            found["candidate"] += (reset * old).T @ inner
            by_gate += old.T @ gated
            slope *= keep
            through *= reset
            back = slope + through
            back += gated[0] @ keeping.T
            back += gated[1] @ resetting.T
            if not within[t]:
                back *= goes_on[t]
        found["input"] = self._by_entry(before, pushed)
        return found, state

    def _by_entry(self, entries: np.ndarray, pushed: np.ndarray) -> np.ndarray:
        """Add up what was pushed back to each entry, given step by step and gate by gate."""
        steps, lanes = entries.shape
        entries = entries.reshape(-1).astype(np.int16)
        order = np.argsort(entries, kind="stable")  # equal entries together
        entries, (step, lane) = entries[order], np.divmod(order, lanes)
        rows = (3 * step * lanes + lane)[:, None] + np.arange(3) * lanes
        rows = pushed.reshape(-1, HIDDEN).take(rows.reshape(-1), axis=0).reshape(-1, 3 * HIDDEN)
        found = np.zeros((VOCABULARY, 3 * HIDDEN), dtype=np.float32)
        cuts = np.searchsorted(entries, np.arange(FREQUENT + 1))
        for entry, (a, b) in enumerate(zip(cuts, cuts[1:])):  # long runs are faster one by one
            found[entry] = rows[a:b].sum(axis=0)
        first = cuts[-1] + np.flatnonzero(np.diff(entries[cuts[-1] :], prepend=-1))
        if len(first):
            found[entries[first]] = np.add.reduceat(rows, first, axis=0)
        return np.ascontiguousarray(_gate_by_gate(found))

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """The natural log likelihood of each whole text, given as entries that end with ``END``."""
        _keep_freed_memory()
        order = np.argsort([-len(t) for t in texts], kind="stable")
        found = np.empty(len(texts))
        for at in range(0, len(texts), TOGETHER):
            some = order[at : at + TOGETHER]
            found[some] = self._side_by_side([texts[i] for i in some])
        return found

    def _side_by_side(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log likelihoods of a few texts, the longest first."""
        entries, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
        ends = np.cumsum(lengths)
        total = np.zeros(len(texts))
        state = np.zeros((len(texts), HIDDEN), dtype=np.float32)
        last = np.full(len(texts), END)
        for at in range(0, int(lengths[0]), WINDOW):
            live = int(np.searchsorted(-lengths, -at))  # texts longer than this come first
            places = (ends - lengths)[:live] + np.arange(at, min(at + WINDOW, int(lengths[0])))[:, None]
            window = entries.take(places, mode="clip")  # beyond a text's end is another's, which doesn't count
            states = np.empty((*window.shape, HIDDEN), dtype=np.float32)
            state, before = state[:live], last[:live]
            for t, after in enumerate(window):
                states[t] = state = self._next(state, before)[0]
                before = after
            last = before
            own = np.flatnonzero(places < ends[:live])
            chances = self._log_chances(states.reshape(-1, HIDDEN).take(own, axis=0), window.reshape(-1)[own])
            total[:live] += np.bincount(own % live, chances, live)
        return total

    def _log_chances(self, states: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The log chance of each entry after each state; the words of one class are worked out together."""
        group = self.group[target]
        order = np.argsort(group, kind="stable")
        states, group, member = states.take(order, axis=0), group[order], self.member[target][order]
        cuts = np.searchsorted(group, np.arange(CLASSES + 1))
        found = np.empty(len(order))
        found[order] = _log_chance(self._class_scores(states), group) + _log_chance(self._word_scores(states, cuts), member)
        return found
