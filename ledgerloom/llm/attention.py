"""A small causal self-attention model of token sequences, in numpy.

A text is cut into windows.  Each scores ``SPAN`` tokens and also sees the
``SPAN`` tokens before them, so windows overlap and every token is scored once,
from at least that much context.  All windows of a batch are computed together.

Tokens are known by their rank in frequency.  The output is split into bands:
the most frequent tokens compete with one entry for each rarer band, and a band's
own tokens only with each other.  In the last band they share its chance by
their counts in the corpus, so no token is impossible.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SPAN = 16
WIDTH = 32
HEAD = 16
#: First ranks of the bands after the most frequent tokens; the last band goes by counts.
BANDS = (64, 128, 192, 256, 384, 512, 768, 1024, 2048, 4096)
#: Tokens of the last band share so many input vectors.
SHARED = 64
#: Input before the text starts.
BEFORE = BANDS[-1] + SHARED
#: Windows computed at once, in scoring and in a training step.
BATCH = 256
TRAINED_BATCH = 256

Weights = dict[str, np.ndarray]

#: Exponents are cut here, far above any that training reaches, so that they stay finite.
LARGEST = np.float32(60)

_LATER = np.triu(np.full((SPAN, 2 * SPAN), -1e9, dtype=np.float32), SPAN + 1)
_BAND_OF = np.searchsorted(BANDS, np.arange(BANDS[-1] + 1), side="right").astype(np.uint8)
_DISTANCE = np.clip(np.arange(SPAN)[:, None] + SPAN - np.arange(2 * SPAN), 0, None)


def _exponentials(values: np.ndarray) -> np.ndarray:
    """Replace values by their exponentials; returns the sums over the last axis."""
    np.minimum(values, LARGEST, out=values)
    np.exp(values, out=values)
    return values @ np.ones(values.shape[-1], dtype=np.float32)


def new_weights(counts: np.ndarray, seed: int = 1) -> Weights:
    """Weights under which tokens are as likely as their counts, by descending rank, say."""
    rng = np.random.default_rng(seed)
    random = lambda scale, *shape: (scale * rng.standard_normal(shape)).astype(np.float32)
    edges = [0, *BANDS, len(counts)]
    bands = [counts[a:b] + 0.5 for a, b in zip(edges, edges[1:])]
    shares = [np.append(bands[0], [b.sum() for b in bands[1:]]), *bands[1:-1]]
    out = {"inputs": random(0.1, BEFORE + 1, WIDTH), "query": random(0.1, WIDTH, HEAD), "key_value": random(0.1, WIDTH, 2 * HEAD)}
    out |= {"mix": random(0.05, HEAD, WIDTH), "hidden": random(0.1, WIDTH, WIDTH), "bias": random(0, WIDTH), "distance": random(0, 2 * SPAN)}
    for i, share in enumerate(shares):
        out |= {f"output{i}": random(0.01, WIDTH, len(share)), f"offset{i}": np.log(share / share.sum()).astype(np.float32)}
    return out


def rare_chances(counts: np.ndarray) -> np.ndarray:
    """Log chance of each token of the last band within it."""
    rare = counts[BANDS[-1] :] + 0.5
    return np.log(rare / rare.sum())


def shown_as(ranks: np.ndarray) -> np.ndarray:
    """The number of the input vector of each token."""
    return np.where(ranks < BANDS[-1], ranks, BANDS[-1] + ranks % SHARED).astype(np.int32)


def windows(ranks: np.ndarray, shown: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (n, 2 * SPAN) and targets (n, SPAN) of a token sequence; unused targets are -1."""
    shown = shown_as(ranks) if shown is None else shown
    n = -(-len(ranks) // SPAN)
    inputs = np.full((n + 1) * SPAN, BEFORE, dtype=np.int32)
    inputs[SPAN + 1 : SPAN + len(ranks)] = shown[:-1]
    targets = np.full(n * SPAN, -1, dtype=np.int32)
    targets[: len(ranks)] = ranks
    blocks = inputs.reshape(-1, SPAN)
    return np.concatenate([blocks[:-1], blocks[1:]], axis=1), targets.reshape(-1, SPAN)


def _banded(targets: np.ndarray) -> Iterator[tuple[int, np.ndarray | slice, np.ndarray]]:
    """For each output table: its number, the places that use it, and their entries.

    Unused places take part in the first table, for speed; their results are dropped.
    """
    band = _BAND_OF[np.clip(targets, 0, BANDS[-1])]
    yield 0, slice(None), np.where(band == 0, np.maximum(targets, 0), BANDS[0] + band - 1)
    order = np.argsort(band, kind="stable")
    cuts = np.searchsorted(band[order], np.arange(1, len(BANDS) + 1))
    for i, (start, end) in enumerate(zip(cuts, cuts[1:]), 1):
        own = order[start:end]
        yield i, own, targets[own] - BANDS[i - 1]


def token_tables(weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Of each token, its key and value, and its query and own vector.

    They depend on the token alone, so they are looked up and not computed for each place.
    """
    inputs = weights["inputs"]
    query = inputs @ weights["query"] * np.float32(HEAD**-0.5)
    return inputs @ weights["key_value"], np.hstack([query, inputs])


def log_chances(weights: Weights, rare: np.ndarray, inputs: np.ndarray, targets: np.ndarray, tables: tuple[np.ndarray, np.ndarray] | None = None, gradient: bool = False) -> tuple[np.ndarray, Weights]:
    """Log chance of every target, 0 where unused, and if asked the gradient of the mean loss."""
    w, count = weights, len(inputs)
    seen_table, own_table = tables or token_tables(weights)
    both = seen_table.take(inputs, axis=0)
    key, value = both[:, :, :HEAD], both[:, :, HEAD:]
    places = inputs[:, SPAN:]
    own = own_table.take(places, axis=0)
    query, own = own[:, :, :HEAD], own.reshape(-1, HEAD + WIDTH)[:, HEAD:]
    seen = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
    seen += w["distance"][_DISTANCE] + _LATER
    seen /= _exponentials(seen)[:, :, None]
    context = (seen @ value).reshape(-1, HEAD)
    mixed = context @ w["mix"]
    mixed += own
    hidden = mixed @ w["hidden"]
    hidden += w["bias"]
    # The offsets of the output are weights of a last entry that is always one.
    state = np.ones((len(mixed), WIDTH + 1), dtype=np.float32)
    np.maximum(hidden, 0, out=state[:, :-1])
    state[:, :-1] += mixed

    flat = targets.ravel()
    used = flat >= 0
    out = np.zeros(len(flat), dtype=np.float32)
    last = np.flatnonzero(flat >= BANDS[-1])
    out[last] = rare[flat[last] - BANDS[-1]]
    grads: Weights = {}
    back = np.zeros_like(mixed)
    for i, rows, entries in _banded(flat):
        part = state[rows]
        chances = part @ np.vstack([w[f"output{i}"], w[f"offset{i}"]])
        at = np.arange(len(part)), entries
        chosen = np.minimum(chances[at], LARGEST)
        total = _exponentials(chances)
        out[rows] += chosen - np.log(total)
        if gradient:
            chances /= total[:, None]
            chances[at] -= 1
            chances *= (used[rows] / np.float32(max(1, used.sum())))[:, None].astype(np.float32)
            summed = part.T @ chances
            grads |= {f"output{i}": summed[:-1], f"offset{i}": summed[-1]}
            back[rows] += chances @ w[f"output{i}"].T
    out *= used
    if not gradient:
        return out.reshape(targets.shape), grads

    inner = back * (hidden > 0)
    grads |= {"hidden": mixed.T @ inner, "bias": inner.sum(0)}
    back += inner @ w["hidden"].T
    grads["mix"] = context.T @ back
    to_context = (back @ w["mix"].T).reshape(count, SPAN, HEAD)
    to_seen = to_context @ value.transpose(0, 2, 1)
    to_seen -= (to_seen * seen).sum(axis=2, keepdims=True)
    to_seen *= seen
    grads["distance"] = np.bincount(_DISTANCE.ravel(), to_seen.sum(0).ravel(), 2 * SPAN).astype(np.float32)
    to_both = np.concatenate([to_seen.transpose(0, 2, 1) @ query, seen.transpose(0, 2, 1) @ to_context], axis=2)
    to_own = np.concatenate([to_seen @ key, back.reshape(count, SPAN, WIDTH)], axis=2)
    seen_grad, own_grad = _by_token(inputs, to_both), _by_token(places, to_own)
    query_grad = own_grad[:, :HEAD] * np.float32(HEAD**-0.5)
    grads |= {"query": w["inputs"].T @ query_grad, "key_value": w["inputs"].T @ seen_grad}
    grads["inputs"] = own_grad[:, HEAD:] + query_grad @ w["query"].T + seen_grad @ w["key_value"].T
    return out.reshape(targets.shape), grads


def _by_token(tokens: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the values of each input token."""
    order = np.argsort(tokens, axis=None, kind="stable")
    sorted_tokens = tokens.ravel()[order]
    first = np.flatnonzero(np.append(True, sorted_tokens[1:] != sorted_tokens[:-1]))
    out = np.zeros((BEFORE + 1, values.shape[-1]), dtype=np.float32)
    out[sorted_tokens[first]] = np.add.reduceat(values.reshape(-1, values.shape[-1])[order], first)
    return out


def train(weights: Weights, rare: np.ndarray, batches: Iterable[tuple[np.ndarray, np.ndarray]], rate: float) -> Weights:
    """New weights after one step of Adam for each batch of inputs and targets."""
    weights = {name: w.copy() for name, w in weights.items()}
    mean = {name: np.zeros_like(w) for name, w in weights.items()}
    square = {name: np.zeros_like(w) for name, w in weights.items()}
    for step, (inputs, targets) in enumerate(batches, 1):
        _, grads = log_chances(weights, rare, inputs, targets, gradient=True)
        now = np.float32(rate * min(1, step / 10) / (1 + step / 20) ** 0.5 / (1 - 0.9**step))
        for name, g in grads.items():
            mean[name] += np.float32(0.1) * (g - mean[name])
            square[name] += np.float32(0.01) * (g * g - square[name])
            weights[name] -= now * mean[name] / (np.sqrt(square[name] / np.float32(1 - 0.99**step)) + np.float32(1e-8))
    return weights
