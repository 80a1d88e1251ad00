"""A small causal self-attention model in numpy: forward pass, gradients and Adam.

It predicts *units*, of which there are few, so that its softmax stays cheap.
All parameters lie in one flat array, which makes averaging models trivial.
"""

from __future__ import annotations

import numpy as np

UNITS = 128
WIDTH = 16
HIDDEN = 32
CONTEXT = 32

SHAPES = {
    "embed": (UNITS, WIDTH),
    "place": (CONTEXT, WIDTH),
    "query": (WIDTH, WIDTH),
    "key": (WIDTH, WIDTH),
    "value": (WIDTH, WIDTH),
    "joined": (WIDTH, WIDTH),
    "up": (WIDTH, HIDDEN),
    "up_bias": (HIDDEN,),
    "down": (HIDDEN, WIDTH),
    "out": (WIDTH, UNITS),
    "out_bias": (UNITS,),
}
SIZES = {name: int(np.prod(shape)) for name, shape in SHAPES.items()}
N_PARAMETERS = sum(SIZES.values())

#: Exponents stop here, far below the overflow of 32-bit floats.
MOST = np.float32(60)

#: 1 where a place (row) may read another one (column).
PAST = np.tri(CONTEXT, dtype=np.float32)


def views(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The named parts of a flat parameter array, sharing its memory."""
    cuts = np.cumsum(list(SIZES.values()))[:-1]
    return {name: part.reshape(SHAPES[name]) for name, part in zip(SHAPES, np.split(flat, cuts))}


def fresh(counts: np.ndarray) -> np.ndarray:
    """Starting parameters, which predict units by their ``counts``."""
    rng, flat = np.random.default_rng(0), np.zeros(N_PARAMETERS, np.float32)
    part = views(flat)
    for name, shape in SHAPES.items():
        if len(shape) == 2:
            part[name][:] = rng.normal(0, 0.3 if name in ("embed", "place") else shape[0] ** -0.5, shape)
    part["query"][:] *= WIDTH**-0.5
    part["out"][:] *= 0.1
    part["out_bias"][:] = np.log((counts + 1) / (counts.sum() + UNITS))
    return flat


def _powers(x: np.ndarray) -> np.ndarray:
    return np.exp(np.minimum(x, MOST, out=x), out=x)


def _times(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``x @ weights`` as one product of two matrices, much faster than one per window."""
    return (x.reshape(-1, x.shape[-1]) @ weights).reshape(*x.shape[:-1], -1)


def forward(p: dict[str, np.ndarray], units: np.ndarray) -> dict[str, np.ndarray]:
    """Activations for ``units`` (windows by places), up to the last hidden layer ``z``."""
    n = units.shape[1]
    x = p["embed"][units] + p["place"][:n]
    q, k, v = (_times(x, p[name]) for name in ("query", "key", "value"))
    a = _powers(q @ k.transpose(0, 2, 1))
    a *= PAST[:n, :n]
    a /= a @ np.ones((n, 1), np.float32)
    read = a @ v
    y = x + _times(read, p["joined"])
    h = np.maximum(_times(y, p["up"]) + p["up_bias"], 0)
    return {"x": x, "q": q, "k": k, "v": v, "a": a, "read": read, "y": y, "h": h, "z": y + _times(h, p["down"])}


def log_shares(p: dict[str, np.ndarray], z: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of the ``wanted`` unit after each row of ``z``."""
    logits = np.column_stack([z, np.ones(len(z), z.dtype)]) @ np.vstack([p["out"], p["out_bias"]])
    found = logits[np.arange(len(wanted)), wanted]
    with np.errstate(over="ignore"):
        total = np.exp(logits, out=logits).sum(axis=1)
    if not np.isfinite(total).all():
        return log_shares(p | {"out_bias": p["out_bias"] - MOST}, z, wanted)
    return found - np.log(total)


def gradient(p: dict[str, np.ndarray], units: np.ndarray, wanted: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Flat gradient of the mean loss over the places with ``weight`` 1."""
    flat = np.zeros(N_PARAMETERS, np.float32)
    g, f = views(flat), forward(p, units)
    shares = _powers(_times(f["z"], p["out"]) + p["out_bias"])
    shares /= shares.sum(axis=-1, keepdims=True)
    np.put_along_axis(shares, wanted[..., None], np.take_along_axis(shares, wanted[..., None], 2) - 1, 2)
    shares *= (weight / max(1, weight.sum()))[..., None].astype(np.float32)
    rows = lambda x: x.reshape(-1, x.shape[-1])
    outer = lambda x, y: rows(x).T @ rows(y)
    g["out"][:], g["out_bias"][:] = outer(f["z"], shares), rows(shares).sum(axis=0)
    dz = _times(shares, p["out"].T)
    dh = _times(dz, p["down"].T) * (f["h"] > 0)
    g["down"][:], g["up"][:], g["up_bias"][:] = outer(f["h"], dz), outer(f["y"], dh), rows(dh).sum(axis=0)
    dy = dz + _times(dh, p["up"].T)
    g["joined"][:] = outer(f["read"], dy)
    dread = _times(dy, p["joined"].T)
    da = dread @ f["v"].transpose(0, 2, 1)
    ds = f["a"] * (da - (da * f["a"]).sum(axis=-1, keepdims=True))
    parts = {"query": ds @ f["k"], "key": ds.transpose(0, 2, 1) @ f["q"], "value": f["a"].transpose(0, 2, 1) @ dread}
    dx = dy
    for name, d in parts.items():
        g[name][:] = outer(f["x"], d)
        dx = dx + _times(d, p[name].T)
    g["place"][: units.shape[1]] = dx.sum(axis=0)
    order = np.argsort(units, axis=None, kind="stable")
    seen, first = np.unique(units.ravel()[order], return_index=True)
    g["embed"][seen] = np.add.reduceat(rows(dx)[order], first, axis=0)
    return flat


def train(flat: np.ndarray, windows: np.ndarray, lengths: np.ndarray, rate: float, batch: int = 32) -> np.ndarray:
    """Parameters after one pass over ``windows``: rows of CONTEXT + 1 units, of which ``lengths`` are real."""
    flat = flat.copy()
    p, mean, square = views(flat), np.zeros_like(flat), np.zeros_like(flat)
    for step, at in enumerate(range(0, len(windows), batch), 1):
        some, real = windows[at : at + batch], lengths[at : at + batch]
        g = gradient(p, some[:, :-1], some[:, 1:], np.arange(1, CONTEXT + 1) < real[:, None])
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        flat -= np.float32(rate) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return flat
