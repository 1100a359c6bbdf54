"""A character tagger: a bidirectional LSTM whose outputs a linear-chain CRF decodes.

Written in numpy. Arrays hold time first and the windows of a batch last, so each step works
on a few long rows. Forward pass, gradients and decoding share this layout.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EMBEDDING, HIDDEN = 8, 8
#: Characters by code point; everything from the last one on shares an id.
CHARACTERS = 129
WINDOW, MARGIN, WINDOWS_AT_ONCE = 256, 16, 1024


def character_ids(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(codes, CHARACTERS - 1).astype(np.uint8)


def run_lstm(inputs: np.ndarray, weight: np.ndarray, reverse: bool, keep: bool = False):
    """Hidden states of an LSTM over ``inputs`` (time, EMBEDDING, batch). With ``keep``, also the
    gates and cells of every step. ``weight``: 4 * HIDDEN rows (input, forget and output gate,
    then the candidate) by embedding, hidden state and bias."""
    steps, _, batch = inputs.shape
    hidden = np.zeros((steps, HIDDEN, batch), np.float32)
    gates = np.zeros((steps if keep else 1, 4 * HIDDEN, batch), np.float32)
    cells = np.zeros((steps if keep else 1, HIDDEN, batch), np.float32)
    state = np.ones((EMBEDDING + HIDDEN + 1, batch), np.float32)
    state[EMBEDDING:-1] = 0
    cell, squashed = np.zeros((HIDDEN, batch), np.float32), np.zeros((HIDDEN, batch), np.float32)
    for t in range(steps - 1, -1, -1) if reverse else range(steps):
        z = gates[t if keep else 0]
        state[:EMBEDDING] = inputs[t]
        np.matmul(weight, state, out=z)
        sigmoids = z[:3 * HIDDEN]
        sigmoids *= 0.5
        np.tanh(z, out=z)
        sigmoids += 1
        sigmoids *= 0.5
        cell *= z[HIDDEN:2 * HIDDEN]
        np.multiply(z[:HIDDEN], z[3 * HIDDEN:], out=squashed)
        cell += squashed
        np.tanh(cell, out=squashed)
        np.multiply(z[2 * HIDDEN:3 * HIDDEN], squashed, out=hidden[t])
        state[EMBEDDING:-1] = hidden[t]
        if keep:
            cells[t] = cell
    return (hidden, gates, cells) if keep else hidden


def lstm_gradients(inputs, weight, reverse, hidden, gates, cells, d_hidden):
    """Gradients of the weight and of the inputs, given those of the hidden states."""
    steps, _, batch = inputs.shape
    d_weight, d_inputs = np.zeros_like(weight), np.zeros_like(inputs)
    d_next, d_cell = np.zeros((HIDDEN, batch), np.float32), np.zeros((HIDDEN, batch), np.float32)
    nothing, bias = np.zeros((HIDDEN, batch), np.float32), np.ones((1, batch), np.float32)
    back = 1 if reverse else -1
    for t in range(steps) if reverse else range(steps - 1, -1, -1):
        first = t + back in (-1, steps)
        i, f, o, g = gates[t].reshape(4, HIDDEN, batch)
        squashed = np.tanh(cells[t])
        d_h = d_hidden[t] + d_next
        d_cell += d_h * o * (1 - squashed ** 2)
        before = nothing if first else cells[t + back]
        d_z = np.concatenate([d_cell * g * i * (1 - i), d_cell * before * f * (1 - f),
                              d_h * squashed * o * (1 - o), d_cell * i * (1 - g ** 2)])
        state = np.concatenate([inputs[t], nothing if first else hidden[t + back], bias])
        d_weight += d_z @ state.T
        d_state = weight.T @ d_z
        d_inputs[t], d_next = d_state[:EMBEDDING], d_state[EMBEDDING:-1]
        d_cell *= f
    return d_weight, d_inputs


def crf_gradients(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood of ``tags`` (time, batch) by the tag scores (time,
    tags, batch) and by the transitions ``moves``: expected minus observed."""
    steps, n, batch = scores.shape
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead, behind = np.empty_like(local), np.empty_like(local)
    ahead[0] = local[0] / local[0].sum(axis=0)
    for t in range(1, steps):
        ahead[t] = (step.T @ ahead[t - 1]) * local[t]
        ahead[t] /= ahead[t].sum(axis=0)
    behind[-1] = 1
    for t in range(steps - 2, -1, -1):
        behind[t] = step @ (behind[t + 1] * local[t + 1])
        behind[t] /= behind[t].sum(axis=0)
    d_scores = ahead * behind
    d_scores /= d_scores.sum(axis=1, keepdims=True)
    right = behind[1:] * local[1:]
    mass = np.einsum("tib,ij,tjb->tb", ahead[:-1], step, right)
    d_moves = np.einsum("tib,tjb->ij", ahead[:-1] / mass[:, None], right) * step
    np.add.at(d_moves, (tags[:-1].ravel(), tags[1:].ravel()), -1)
    d_scores -= tags[:, None] == np.arange(n)[:, None]
    return d_scores, d_moves


def decode(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best tags (time, batch) by Viterbi.

    Tag 0 everywhere is best where its lead at every step exceeds what transitions can add on
    entering and leaving other tags. Only the remaining windows are searched.
    """
    steps, n, batch = scores.shape
    tags = np.zeros((steps, batch), np.int8)
    gain = 2 * max(0.0, float(moves.max() - moves[0, 0]))
    open_ = np.flatnonzero((scores[:, 0] - scores[:, 1:].max(axis=1)).min(axis=0) <= gain)
    if len(open_):
        scores = scores[:, :, open_]
        best, origin = scores[0], np.empty((steps, n, len(open_)), np.int8)
        for t in range(1, steps):
            paths = best[:, None] + moves[:, :, None]
            origin[t] = paths.argmax(axis=0)
            best = paths.max(axis=0) + scores[t]
        last, columns = best.argmax(axis=0), np.arange(len(open_))
        for t in range(steps - 1, -1, -1):
            tags[t, open_] = last
            last = origin[t, last, columns]
    return tags


@dataclass
class CharTagger:
    embedding: np.ndarray   # (CHARACTERS, EMBEDDING)
    ahead: np.ndarray       # weights of the LSTM from left to right
    behind: np.ndarray      # and from right to left
    out: np.ndarray         # (tags, 2 * HIDDEN + 1)
    moves: np.ndarray       # (tags, tags): score of a tag after another

    def scores(self, ids: np.ndarray) -> np.ndarray:
        """Tag scores (time, tags, batch) of windows of character ids (time, batch)."""
        inputs = self.embedding.T[:, ids].transpose(1, 0, 2)
        found = np.matmul(self.out[:, :HIDDEN], run_lstm(inputs, self.ahead, False))
        found += np.matmul(self.out[:, HIDDEN:-1], run_lstm(inputs, self.behind, True))
        return found + self.out[:, -1:]

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """The tag of every character of every text."""
        core = WINDOW - 2 * MARGIN
        lengths = np.array([len(t) for t in texts], np.int64)
        counts = np.maximum(1, -(-(lengths - 2 * MARGIN) // core))
        # Each text lies apart from the next, so that windows can be cut from one array.
        starts = np.concatenate([[0], np.cumsum(counts * core + 2 * MARGIN)])
        ids = np.zeros(starts[-1], np.uint8)
        for text, start in zip(texts, starts):
            ids[start:start + len(text)] = character_ids(text)
        firsts = np.concatenate([start + core * np.arange(n) for start, n in zip(starts, counts)])
        tags = np.zeros(len(ids), np.int8)
        steps = np.arange(WINDOW)[:, None]
        opening = np.isin(firsts, starts[:-1])
        closing = np.isin(firsts + WINDOW, starts[1:])
        for at in range(0, len(firsts), WINDOWS_AT_ONCE):
            part = slice(at, at + WINDOWS_AT_ONCE)
            places = firsts[part] + steps
            found = decode(self.scores(ids[places]), self.moves)
            own = (((steps >= MARGIN) | opening[part]) & ((steps < WINDOW - MARGIN) | closing[part])
                   & (found > 0))
            tags[places[own]] = found[own]
        return [tags[start:start + n] for start, n in zip(starts, lengths)]


def train(windows: list[str], tags: np.ndarray, n_tags: int, epochs: int = 8, batch: int = 128,
          rate: float = 0.03, seed: int = 0) -> CharTagger:
    """Adam on the negative log-likelihood of ``tags`` (windows, length); shorter windows are padded."""
    rng = np.random.default_rng(seed)
    ids = np.zeros(tags.shape, np.uint8)
    for row, window in zip(ids, windows):
        row[:len(window)] = character_ids(window)
    wide = EMBEDDING + HIDDEN + 1
    shapes = [(CHARACTERS, EMBEDDING), (4 * HIDDEN, wide), (4 * HIDDEN, wide), (n_tags, 2 * HIDDEN + 1),
              (n_tags, n_tags)]
    params = [rng.normal(0, s, shape).astype(np.float32)
              for s, shape in zip((0.5, 0.3, 0.3, 0.3, 0.01), shapes)]
    for lstm in params[1:3]:
        lstm[HIDDEN:2 * HIDDEN, -1] += 1
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step, total = 0, epochs * -(-len(ids) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(ids))
        for at in range(0, len(order), batch):
            pick = order[at:at + batch]
            grads = _gradients(params, ids[pick].T, tags[pick].T)
            step += 1
            pace = rate * (1 - step / (total + 1))
            for p, g, m, v in zip(params, grads, first, second):
                g = np.clip(g / len(pick), -1, 1)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return CharTagger(*params)


def _gradients(params: list[np.ndarray], ids: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
    embedding, ahead, behind, out, moves = params
    inputs = np.ascontiguousarray(embedding.T[:, ids].transpose(1, 0, 2))
    runs = [run_lstm(inputs, ahead, False, keep=True), run_lstm(inputs, behind, True, keep=True)]
    states = np.concatenate([runs[0][0], runs[1][0], np.ones_like(inputs[:, :1])], axis=1)
    d_scores, d_moves = crf_gradients(np.matmul(out, states), moves, tags)
    d_out = np.einsum("tkb,thb->kh", d_scores, states)
    d_states = np.matmul(out.T, d_scores)
    d_ahead, d_inputs = lstm_gradients(inputs, ahead, False, *runs[0], d_states[:, :HIDDEN])
    d_behind, more = lstm_gradients(inputs, behind, True, *runs[1], d_states[:, HIDDEN:-1])
    d_embedding = np.zeros_like(embedding)
    np.add.at(d_embedding, ids, (d_inputs + more).transpose(0, 2, 1))
    return [d_embedding, d_ahead, d_behind, d_out, d_moves]
