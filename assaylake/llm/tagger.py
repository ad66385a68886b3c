"""A character-level bidirectional LSTM with a linear-chain CRF layer (Lample et al., 2016).

Tags use the BIO scheme: 0 is outside any span, and span type ``k`` begins with ``2k + 1`` and continues
with ``2k + 2``. The input and forget gates are coupled, which bounds the cell state, so a model trained
on short windows generalizes to long ones. The batch dimension is the last array axis, and the forward
and backward directions are computed in the same step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from assaylake.llm.arrays import enumerate_segments, is_group_start

OUTSIDE = 0

_N_SYMBOLS = 129
_BLANK = ord(" ")
_FORBIDDEN_SCORE = -1e4
_WINDOWS_PER_BATCH = 1008


class Tagger(NamedTuple):
    embedding: np.ndarray
    """Shape (features, symbols)."""
    gates: np.ndarray
    """Shape (directions, 3 * hidden, hidden + features + 1), stacking input gate, output gate and candidate."""
    output: np.ndarray
    """Shape (directions, tags, hidden)."""
    bias: np.ndarray
    transitions: np.ndarray
    """Shape (tags, tags), indexed by [previous tag, next tag]."""


@dataclass(frozen=True)
class TaggerConfig:
    """Model dimensions and training hyperparameters."""

    hidden: int = 12
    features: int = 6
    steps: int = 350
    batch: int = 48
    window: int = 64
    learning_rate: float = 0.04
    seed: int = 0


def encode_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points to model inputs: lowercase ASCII, with one symbol each for digits, whitespace and non-ASCII."""
    table = np.maximum(np.arange(_N_SYMBOLS, dtype=np.uint8), _BLANK)
    table[ord("0") : ord("9") + 1] = ord("0")
    table[ord("A") : ord("Z") + 1] += 32
    return table.take(code_points, mode="clip")


def find_spans(
    tagger: Tagger,
    symbols: np.ndarray,
    offsets: np.ndarray,
    window_size: int = 384,
    overlap: int = 64,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the text index, type, start and end of every span, decoding each text in overlapping windows."""
    lengths = np.diff(offsets)
    stride = window_size - overlap
    text_ids, window_indices = enumerate_segments(
        np.maximum(-(-(lengths - overlap) // stride), 1)
    )
    starts = window_indices * stride
    padded = np.append(symbols, np.zeros(window_size, np.uint8))
    windows = np.lib.stride_tricks.sliding_window_view(padded, window_size)[
        offsets[text_ids] + starts
    ]
    windows[np.arange(window_size) >= (lengths[text_ids] - starts)[:, None]] = _BLANK
    # Scoring relative to the outside tag preserves the best paths and lets more windows skip Viterbi decoding.
    tagger = tagger._replace(output=tagger.output - tagger.output[:, [OUTSIDE]])
    batches = np.split(
        windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
    )
    paths = decode_best_paths(
        (compute_emissions(tagger, batch.T.copy()) for batch in batches),
        tagger.transitions,
    ).T
    for text_id in np.unique(text_ids[paths.any(axis=1)]).tolist():
        for span in _path_to_spans(
            merge_window_paths(paths[text_ids == text_id], overlap)[: lengths[text_id]]
        ):
            yield text_id, *span


def merge_window_paths(paths: np.ndarray, overlap: int) -> np.ndarray:
    """Merge the tag paths of overlapping windows into one path for the whole text.

    Adjacent windows are joined where their tags agree, as close as possible to the middle of the
    overlap. Every transition in the result then comes from some window's path, so no span is split.
    """
    stride = paths.shape[1] - overlap
    centre_distance = np.abs(np.arange(overlap) - overlap // 2)
    cut_points = (
        centre_distance + overlap * (paths[:-1, stride:] != paths[1:, :overlap])
    ).argmin(axis=1)
    positions = np.arange(paths.shape[1])
    starts = np.append(0, cut_points)
    ends = np.append(stride + cut_points, paths.shape[1])
    return paths[(positions >= starts[:, None]) & (positions < ends[:, None])]


def compute_emissions(
    tagger: Tagger, symbols: np.ndarray, trace: list | None = None
) -> np.ndarray:
    """Compute each tag's score at each position. ``trace`` collects per-step activations for backpropagation."""
    seq_len, batch_size = symbols.shape
    hidden_size = tagger.output.shape[2]
    inputs = np.ones((2, tagger.gates.shape[2], batch_size), np.float32)
    hidden = inputs[:, :hidden_size]
    features = inputs[:, hidden_size:-1]
    hidden[:] = 0
    cell, tanh_cell = np.zeros((2, 2, hidden_size, batch_size), np.float32)
    # Put the gate type on the first axis so each elementwise operation runs on a contiguous array.
    weights = np.stack(np.split(tagger.gates, 3, axis=1))
    in_gate, out_gate, candidate = gates = np.empty(
        (3, 2, hidden_size, batch_size), np.float32
    )
    sigmoid_gates = gates[:2]
    embedded = tagger.embedding.take(symbols, axis=1, mode="clip")
    forward, backward = logits = np.empty((2, len(tagger.bias), batch_size), np.float32)
    scores = np.full((seq_len, len(tagger.bias), batch_size), tagger.bias[:, None])
    for step in range(seq_len):
        features[0], features[1] = embedded[:, step], embedded[:, ~step]
        np.tanh(np.matmul(weights, inputs, out=gates), out=gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        prev_state = None if trace is None else (inputs.copy(), cell.copy())
        np.subtract(candidate, cell, out=tanh_cell)
        tanh_cell *= in_gate
        cell += tanh_cell
        np.multiply(out_gate, np.tanh(cell, out=tanh_cell), out=hidden)
        np.matmul(tagger.output, hidden, out=logits)
        scores[step] += forward
        scores[~step] += backward
        if trace is not None:
            trace.append((*prev_state, np.hstack(gates), tanh_cell.copy()))
    return scores


def decode_best_paths(
    batches: Iterable[np.ndarray], transitions: np.ndarray
) -> np.ndarray:
    """Return the Viterbi path of each window, given batches of emission scores.

    Decoding is skipped where the outside tag leads at every position by more than transitions could
    offset. The few remaining windows are buffered across batches and decoded together.
    """
    gain = transitions - transitions[OUTSIDE, OUTSIDE]
    max_gain = np.maximum(gain.max(axis=0) + np.maximum(gain[:, OUTSIDE], 0), 0)
    needs_decoding, pending, decoded = [], [], []
    for scores in batches:
        if sum(batch.shape[2] for batch in pending) >= _WINDOWS_PER_BATCH:
            decoded.append(_viterbi(np.dstack(pending), transitions))
            pending = []
        max_margin = (
            scores.max(axis=0) - scores[:, OUTSIDE].min(axis=0) + max_gain[:, None]
        )
        needs_decoding.append((np.delete(max_margin, OUTSIDE, axis=0) >= 0).any(axis=0))
        pending.append(scores.compress(needs_decoding[-1], axis=2))
    decoded.append(_viterbi(np.dstack(pending), transitions))
    paths = np.full((len(decoded[0]), sum(map(len, needs_decoding))), OUTSIDE, np.int8)
    paths[:, np.concatenate(needs_decoding)] = np.hstack(decoded)
    return paths


def _viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Overwrite the emission scores in place with each tag's best path score, then backtrack."""
    for step in range(1, len(scores)):
        scores[step] += (scores[step - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    path = [scores[-1].argmax(axis=0)]
    for step_scores in scores[-2::-1]:
        path.append((step_scores + transitions.take(path[-1], axis=1)).argmax(axis=0))
    return np.array(path[::-1], np.int8)


def init_tagger(n_span_types: int, config: TaggerConfig) -> Tagger:
    rng = np.random.default_rng(config.seed)
    hidden_size = config.hidden
    n_tags = 2 * n_span_types + 1
    prev_tag, next_tag = np.indices((n_tags, n_tags))
    allowed = (
        (next_tag % 2 == 1)
        | (next_tag == OUTSIDE)
        | ((prev_tag + 1) // 2 == next_tag // 2)
    )
    weights = [
        rng.normal(0, 0.5, (config.features, _N_SYMBOLS)),
        rng.normal(0, 0.2, (2, 3 * hidden_size, hidden_size + config.features + 1)),
        rng.normal(0, 0.2, (2, n_tags, hidden_size)),
        np.where(np.arange(n_tags) == OUTSIDE, 3.0, 0.0),
        np.where(allowed, 0.0, _FORBIDDEN_SCORE),
    ]
    # Initialize input gate biases so memory timescales range from one character to the length of a span.
    weights[1][:, :hidden_size, -1] = np.linspace(-1.5, 0.5, hidden_size)
    return Tagger(*(weight.astype(np.float32) for weight in weights))


def fit_tagger(
    symbols: np.ndarray, tags: np.ndarray, n_span_types: int, config: TaggerConfig
) -> Tagger:
    """Train with Adam on random windows of one tagged sequence, decaying the learning rate to zero."""
    rng = np.random.default_rng(config.seed)
    tagger = init_tagger(n_span_types, config)
    moments = [np.zeros((2, *weight.shape), np.float32) for weight in tagger]
    for step in range(1, config.steps + 1):
        positions = (
            np.arange(config.window)[:, None]
            + rng.integers(len(tags), size=config.batch)
        ) % len(tags)
        learning_rate = config.learning_rate * min(1, 2 * (1 - step / config.steps))
        for weight, grad, (m, v) in zip(
            tagger,
            compute_gradients(tagger, symbols[positions], tags[positions]),
            moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.02 * (grad**2 - v)
            weight -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.98**step)) + 1e-6)
            )
    return tagger


def compute_gradients(tagger: Tagger, symbols: np.ndarray, tags: np.ndarray) -> Tagger:
    """Compute gradients of the CRF negative log-likelihood plus a per-character cross-entropy loss.

    The second term makes the emissions confident on their own, so few windows need Viterbi decoding.
    """
    trace: list[tuple[np.ndarray, ...]] = []
    scores = compute_emissions(tagger, symbols, trace)
    targets = np.eye(len(tagger.bias), dtype=np.float32)[tags].transpose(0, 2, 1)
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    marginals, expected_transitions = _forward_backward(
        exp_scores, np.exp(tagger.transitions, dtype=np.float64)
    )
    d_scores = (
        marginals + exp_scores / exp_scores.sum(axis=1, keepdims=True) - 2 * targets
    ).astype(np.float32)

    inputs, prev_cell, gates, tanh_cell = map(np.stack, zip(*trace))
    in_gate, out_gate, candidate = np.split(gates, 3, axis=2)
    hidden_size = in_gate.shape[2]
    d_logits = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_hidden_from_scores = tagger.output.mT @ d_logits
    dh_dc = out_gate * (1 - tanh_cell**2)
    gate_grads = [
        (candidate - prev_cell) * 2 * in_gate * (1 - in_gate),
        tanh_cell * 2 * out_gate * (1 - out_gate),
    ]
    d_gates = np.concatenate([*gate_grads, in_gate * (1 - candidate**2)], axis=2)
    d_inputs = np.zeros((len(inputs) + 1, *inputs.shape[1:]), np.float32)
    d_cell = np.float32(0)
    for step in reversed(range(len(inputs))):
        d_hidden = d_hidden_from_scores[step] + d_inputs[step + 1, :, :hidden_size]
        d_cell = d_cell + d_hidden * dh_dc[step]
        d_gates[step] *= np.concatenate([d_cell, d_hidden, d_cell], axis=1)
        d_inputs[step] = tagger.gates.mT @ d_gates[step]
        d_cell = d_cell * (1 - in_gate[step])
    d_features = (
        d_inputs[:-1, 0, hidden_size:-1] + d_inputs[-2::-1, 1, hidden_size:-1]
    ).transpose(1, 0, 2)
    return Tagger(
        embedding=np.stack(
            [
                np.bincount(symbols.ravel(), grad.ravel(), _N_SYMBOLS)
                for grad in d_features
            ]
        ),
        gates=(d_gates @ inputs.mT).sum(axis=0),
        output=(d_logits @ (out_gate * tanh_cell).mT).sum(axis=0),
        bias=d_scores.sum(axis=(0, 2)),
        transitions=expected_transitions - (targets[:-1] @ targets[1:].mT).sum(axis=0),
    )


def _forward_backward(
    exp_scores: np.ndarray, exp_transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each tag at each position, and the expected transition counts."""
    alpha, beta = exp_scores.copy(), exp_scores.copy()
    for step in range(1, len(exp_scores)):
        alpha[step] *= exp_transitions.T @ alpha[step - 1]
        alpha[step] /= alpha[step].sum(axis=0)
        beta[~step] *= exp_transitions @ beta[-step]
        beta[~step] /= beta[~step].sum(axis=0)
    joint = alpha.copy()
    joint[:-1] *= exp_transitions @ beta[1:]
    totals = joint.sum(axis=1, keepdims=True)
    return joint / totals, exp_transitions * ((alpha / totals)[:-1] @ beta[1:].mT).sum(
        axis=0
    )


def _path_to_spans(path: np.ndarray) -> Iterator[tuple[int, int, int]]:
    span_types = (path - 1) // 2
    starts = np.flatnonzero(is_group_start(span_types) | (path % 2 == 1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(path)]):
        if path[start] != OUTSIDE:
            yield int(span_types[start]), start, end
