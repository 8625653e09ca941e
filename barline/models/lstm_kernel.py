"""A two-layer LSTM regressor in NumPy, trained inside one Spark task per model.

Architecture: LSTM(50, full sequence) -> dropout 0.2 -> LSTM(50, last step)
-> dropout 0.2 -> dense 25 with ReLU -> dense 1; mean squared error, Adam
(learning rate 0.001), mini-batches of 32 reshuffled every epoch, the last
20% of samples held out for validation.  Cells use sigmoid gates and tanh,
input weights are Glorot-uniform, recurrent weights orthogonal and the
forget-gate bias starts at 1 (Hochreiter and Schmidhuber 1997; Kingma and
Ba 2015).
"""

from __future__ import annotations

import numpy as np


def _sigmoid(z):
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def _glorot(rng, fan_in, fan_out):
    lim = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-lim, lim, size=(fan_in, fan_out))


def _orthogonal(rng, rows, cols):
    a = rng.normal(size=(max(rows, cols), min(rows, cols)))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    return q if q.shape == (rows, cols) else q.T


def init_params(n_in: int, units: int = 50, dense: int = 25, seed: int = 0,
                dtype=np.float64) -> dict:
    rng = np.random.default_rng(seed)
    p = {}
    for name, fan_in in (("1", n_in), ("2", units)):
        p["W" + name] = _glorot(rng, fan_in, 4 * units)
        p["U" + name] = np.hstack([_orthogonal(rng, units, units) for _ in range(4)])
        b = np.zeros(4 * units)
        b[units:2 * units] = 1.0  # forget gate
        p["b" + name] = b
    p["Wd"] = _glorot(rng, units, dense)
    p["bd"] = np.zeros(dense)
    p["Wo"] = _glorot(rng, dense, 1)
    p["bo"] = np.zeros(1)
    return {k: v.astype(dtype) for k, v in p.items()}


PARAM_ORDER = ["W1", "U1", "b1", "W2", "U2", "b2", "Wd", "bd", "Wo", "bo"]


def flatten(p: dict) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in PARAM_ORDER])


def unflatten(v: np.ndarray, n_in: int, units: int = 50, dense: int = 25) -> dict:
    shapes = {"W1": (n_in, 4 * units), "U1": (units, 4 * units), "b1": (4 * units,),
              "W2": (units, 4 * units), "U2": (units, 4 * units), "b2": (4 * units,),
              "Wd": (units, dense), "bd": (dense,), "Wo": (dense, 1), "bo": (1,)}
    out, i = {}, 0
    for k in PARAM_ORDER:
        n = int(np.prod(shapes[k]))
        out[k] = np.asarray(v[i:i + n], dtype=float).reshape(shapes[k])
        i += n
    return out


def _lstm_forward(x, w, u, b):
    """One LSTM layer over all steps.  Gate columns are laid out input, forget,
    output (sigmoids, one slice) and cell candidate (tanh)."""
    n, t_len, _ = x.shape
    units = u.shape[0]
    h = np.zeros((n, units), dtype=x.dtype)
    c = np.zeros((n, units), dtype=x.dtype)
    xw = x @ w + b
    cache, hs = [], np.empty((n, t_len, units), dtype=x.dtype)
    s3 = 3 * units
    for t in range(t_len):
        z = xw[:, t] + h @ u
        sig = _sigmoid(z[:, :s3])
        g = np.tanh(z[:, s3:])
        i, f, o = sig[:, :units], sig[:, units:2 * units], sig[:, 2 * units:]
        c_prev = c
        c = f * c + i * g
        tc = np.tanh(c)
        h_prev = h
        h = o * tc
        hs[:, t] = h
        cache.append((sig, g, c_prev, tc, h_prev))
    return hs, cache


def _lstm_backward(x, w, u, cache, dhs):
    """Backpropagation through time; only the recurrent step stays in the loop,
    the weight gradients are one matrix product over all steps."""
    n, t_len, n_in = x.shape
    units = u.shape[0]
    s3 = 3 * units
    dz_all = np.empty((n, t_len, 4 * units), dtype=x.dtype)
    h_prev_all = np.empty((n, t_len, units), dtype=x.dtype)
    dh_next = np.zeros((n, units), dtype=x.dtype)
    dc_next = np.zeros((n, units), dtype=x.dtype)
    for t in reversed(range(t_len)):
        sig, g, c_prev, tc, h_prev = cache[t]
        i, f, o = sig[:, :units], sig[:, units:2 * units], sig[:, 2 * units:]
        dh = dhs[:, t] + dh_next
        dc = dh * o * (1.0 - tc * tc) + dc_next
        dz = dz_all[:, t]
        dz[:, :units] = dc * g
        dz[:, units:2 * units] = dc * c_prev
        dz[:, 2 * units:s3] = dh * tc
        dz[:, :s3] *= sig * (1.0 - sig)
        dz[:, s3:] = dc * i * (1.0 - g * g)
        h_prev_all[:, t] = h_prev
        dh_next = dz @ u.T
        dc_next = dc * f
    flat = dz_all.reshape(-1, 4 * units)
    dw = x.reshape(-1, n_in).T @ flat
    du = h_prev_all.reshape(-1, units).T @ flat
    db = flat.sum(axis=0)
    dx = dz_all @ w.T
    return dx, dw, du, db


def forward(p: dict, x: np.ndarray, rng=None, rate: float = 0.2):
    """Predictions for frames ``x`` (n, steps, features); dropout only with ``rng``."""
    h1, c1 = _lstm_forward(x, p["W1"], p["U1"], p["b1"])
    m1 = ((rng.random(h1.shape) >= rate) / (1.0 - rate)).astype(h1.dtype) if rng is not None else None
    a1 = h1 * m1 if m1 is not None else h1
    h2s, c2 = _lstm_forward(a1, p["W2"], p["U2"], p["b2"])
    h2 = h2s[:, -1]
    m2 = ((rng.random(h2.shape) >= rate) / (1.0 - rate)).astype(h2.dtype) if rng is not None else None
    a2 = h2 * m2 if m2 is not None else h2
    zd = a2 @ p["Wd"] + p["bd"]
    ad = np.maximum(zd, 0.0)
    y = (ad @ p["Wo"] + p["bo"])[:, 0]
    return y, (x, h1, c1, m1, a1, h2s, c2, m2, a2, zd, ad)


def gradients(p: dict, x: np.ndarray, y: np.ndarray, rng=None) -> tuple[float, dict]:
    """Mean squared error of a batch and its gradient with respect to every parameter."""
    pred, (x, h1, c1, m1, a1, h2s, c2, m2, a2, zd, ad) = forward(p, x, rng)
    n = len(y)
    err = pred - y
    loss = float(np.mean(err * err))
    dy = (2.0 / n) * err[:, None]
    g = {"Wo": ad.T @ dy, "bo": dy.sum(axis=0)}
    dad = dy @ p["Wo"].T
    dzd = dad * (zd > 0)
    g["Wd"] = a2.T @ dzd
    g["bd"] = dzd.sum(axis=0)
    da2 = dzd @ p["Wd"].T
    dh2 = da2 * m2 if m2 is not None else da2
    dh2s = np.zeros_like(h2s)
    dh2s[:, -1] = dh2
    da1, g["W2"], g["U2"], g["b2"] = _lstm_backward(a1, p["W2"], p["U2"], c2, dh2s)
    dh1 = da1 * m1 if m1 is not None else da1
    _, g["W1"], g["U1"], g["b1"] = _lstm_backward(x, p["W1"], p["U1"], c1, dh1)
    return loss, g


def train(x: np.ndarray, y: np.ndarray, epochs: int = 20, batch: int = 32, seed: int = 0,
          lr: float = 0.001, validation: float = 0.2, units: int = 50, dense: int = 25,
          dtype=np.float32):
    """Fit the network; returns ``(params, loss per epoch, validation loss per epoch)``.

    Training runs in single precision by default, as usual for such networks;
    the vectorised math is several times faster in it.
    """
    x = np.asarray(x, dtype=dtype)
    y = np.asarray(y, dtype=dtype)
    n = len(y)
    n_val = int(n * validation)
    n_fit = n - n_val
    xf, yf, xv, yv = x[:n_fit], y[:n_fit], x[n_fit:], y[n_fit:]
    p = init_params(x.shape[2], units, dense, seed, dtype=dtype)
    rng = np.random.default_rng(seed + 1)
    m = {k: np.zeros_like(v) for k, v in p.items()}
    v2 = {k: np.zeros_like(v) for k, v in p.items()}
    b1, b2, eps, step = 0.9, 0.999, 1e-7, 0
    losses, val_losses = [], []
    for _ in range(epochs):
        order = rng.permutation(n_fit)
        total = 0.0
        for s in range(0, n_fit, batch):
            idx = order[s:s + batch]
            loss, g = gradients(p, xf[idx], yf[idx], rng)
            total += loss * len(idx)
            step += 1
            for k in p:
                m[k] = b1 * m[k] + (1 - b1) * g[k]
                v2[k] = b2 * v2[k] + (1 - b2) * g[k] * g[k]
                mh = m[k] / (1 - b1 ** step)
                vh = v2[k] / (1 - b2 ** step)
                p[k] -= lr * mh / (np.sqrt(vh) + eps)
        losses.append(total / max(n_fit, 1))
        if n_val:
            pv, _ = forward(p, xv)
            val_losses.append(float(np.mean((pv - yv) ** 2)))
        else:
            val_losses.append(float("nan"))
    return p, losses, val_losses


def frames_from_rows(features: np.ndarray, length: int) -> np.ndarray:
    """Frames of ``length`` consecutive rows before each row ``t >= length``."""
    n = len(features)
    if n <= length:
        return np.empty((0, length, features.shape[1]))
    idx = np.arange(length)[None, :] + np.arange(n - length)[:, None]
    return features[idx]


def fill_gaps(features: np.ndarray) -> np.ndarray:
    """Missing inputs take the feature's last known value (0 before any), so a
    frame with a gap still trains instead of poisoning the gradient."""
    import pandas as pd
    return pd.DataFrame(features).ffill().fillna(0.0).to_numpy(dtype=float)
