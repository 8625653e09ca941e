"""Numeric kernels for ARIMA models of one series (NumPy, run inside Spark tasks).

Likelihoods are exact Gaussian likelihoods of a stationary ARMA process,
computed by a Kalman filter started from the stationary state covariance;
the innovation variance is concentrated out.  References: Gardner, Harvey
and Phillips (1980) for the filter, Hannan and Rissanen (1982) for the
regression starting values, Hyndman and Khandakar (2008) for the stepwise
order search, Kwiatkowski, Phillips, Schmidt and Shin (1992) for KPSS.
"""

from __future__ import annotations

import math

import numpy as np

LOG_2PI = math.log(2.0 * math.pi)
# Bound of |phi| and |theta| for the ARMA(1,1) search: stationary and invertible.
EDGE = 1.0 - 1e-7


def arma11_filter(x: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of squared standardised innovations and of their log variances, for many parameter pairs.

    State ``(x_t, theta e_t)`` with the stationary start; the filter runs
    once over the series for all pairs at once (vectorised over the pairs).
    """
    p11 = (1.0 + 2.0 * phi * theta + theta * theta) / (1.0 - phi * phi)
    a = np.zeros_like(phi)
    ssq = np.zeros_like(phi)
    logf = np.zeros_like(phi)
    th2 = theta * theta
    for y in x:
        v = y - a
        f = p11
        ssq += v * v / f
        logf += np.log(f)
        g = (phi * p11 + theta) / f
        a = phi * a + g * v
        p11 = phi * phi * p11 + 2.0 * phi * theta + th2 + 1.0 - g * g * f
    return ssq, logf


def arma11_loglik_grid(x: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Exact concentrated log-likelihood of zero-mean ARMA(1,1) for many parameter pairs."""
    n = len(x)
    ssq, logf = arma11_filter(x, phi, theta)
    return -0.5 * n * (LOG_2PI + np.log(ssq / n) + 1.0) - 0.5 * logf


def arma11_at(x: np.ndarray, phi: float, theta: float) -> tuple[float, float, float]:
    """Innovation variance, log-likelihood and forecast of the next value at one parameter pair, by the filter."""
    n = len(x)
    p11 = (1.0 + 2.0 * phi * theta + theta * theta) / (1.0 - phi * phi)
    a = ssq = logf = 0.0
    for y in x.tolist():
        v = y - a
        ssq += v * v / p11
        logf += math.log(p11)
        g = (phi * p11 + theta) / p11
        a = phi * a + g * v
        p11 = phi * phi * p11 + 2.0 * phi * theta + theta * theta + 1.0 - g * g * p11
    return ssq / n, -0.5 * n * (LOG_2PI + math.log(ssq / n) + 1.0) - 0.5 * logf, a


class _Arma11Sums:
    """The exact likelihood of ARMA(1,1) from a few sums over the series for each ``theta``.

    Given the first value and the first innovation, all other innovations follow, and
    their squares add up to a polynomial in ``phi + theta`` whose coefficients depend
    on ``theta`` alone.  Those are sums of the series' autocovariances and values
    weighted by powers of ``-theta``, so any number of ``phi`` costs no further pass.
    The first innovation is then integrated out.
    """

    def __init__(self, x: np.ndarray):
        n = len(x)
        spectrum = np.fft.rfft(x, 2 * n)
        lagged = np.fft.irfft(spectrum * spectrum.conj(), 2 * n)[1:n]
        self.n, self.first, self.squares = n, x[0], float(x @ x)
        # Powers are products of a low one, below ``step``, and a multiple of ``step``; each row has what one low power weighs.
        self.step = math.isqrt(n - 1) + 1
        weighted = np.zeros((self.step, self.step, 3))
        weighted.reshape(-1, 3)[:n] = np.column_stack([np.r_[lagged, 0.0], x, x[::-1]])
        self.weighted = weighted.swapaxes(0, 1).reshape(self.step, -1)

    def total(self, theta: np.ndarray, phi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of squared standardised innovations and their log variances; row ``i`` of ``phi`` goes with ``theta[i]``."""
        q = -theta
        low, high = (np.vander(base, self.step, increasing=True) for base in (q, q ** self.step))
        cross, start, end = np.einsum("ij,ijk->ki", high, (low @ self.weighted).reshape(len(q), self.step, 3))
        last, rest = q ** (self.n - 1), 1.0 - q * q
        held = (self.squares + 2.0 * q * cross - end * end) / rest
        fade = q * (start - last * end) / rest
        weight = (q * q * (1.0 - last * last) / rest)[:, None]
        theta, cross, held, fade, start = (v[:, None] for v in (theta, cross, held, fade, start))
        s = phi + theta
        var = 1.0 + 2.0 * phi * theta + theta * theta
        # Variance of the first value, and of the first innovation once that value is known.
        g, h = var / (1.0 - phi * phi), s * s / var
        m = -self.first * h
        d = start - self.first - s * fade
        known = self.squares - self.first ** 2 - 2.0 * s * cross + s * s * held + 2.0 * m * d + m * m * weight
        b = d + m * weight
        spread = 1.0 + h * weight
        return self.first ** 2 / g + known - h * b * b / spread, np.log(g * spread)


# Below this share of the series' squares, rounding errors of the sums count, and the filter is used.
SUMS_HOLD = 1e-4


def _search_arma11(total, n: int, rounds: int, zoom: int, starts: int) -> tuple[float, float, float]:
    """``(phi, theta, total)`` of the highest likelihood; see ``fit_arma11``."""
    def at(a: np.ndarray, b: np.ndarray, ridge: np.ndarray):
        # theta = tanh(a); phi = tanh(b), or b - theta on the ridge coordinates.
        theta = np.tanh(a)
        phi = np.where(ridge[:, None], b - theta[:, None], np.tanh(b))
        ok = (np.abs(theta) < EDGE)[:, None] & (np.abs(phi) < EDGE)
        with np.errstate(all="ignore"):
            ssq, logf = total(np.clip(theta, -EDGE, EDGE), np.clip(phi, -EDGE, EDGE))
            ll = -0.5 * n * (LOG_2PI + np.log(ssq / n) + 1.0) - 0.5 * logf
        return np.where(ok & np.isfinite(ll), ll, -np.inf), phi, theta, ssq

    centres = []
    for a, b, ridge in [(np.linspace(-9.0, 9.0, 101), np.linspace(-9.0, 9.0, 101), False),
                        (np.linspace(-8.0, 8.0, 121), np.linspace(-0.4, 0.4, 41), True)]:
        ll = at(a, np.tile(b, (len(a), 1)), np.full(len(a), ridge))[0]
        for k in np.argsort(-ll, axis=None)[:starts]:
            i, j = np.unravel_index(k, ll.shape)
            centres.append((a[i], b[j], ll[i, j], a[1] - a[0], b[1] - b[0], ridge))
    ca, cb, best, wa, wb, ridge = (np.array(v) for v in zip(*centres))
    offsets = np.linspace(-1.0, 1.0, zoom)
    rows = np.arange(len(ca))
    for _ in range(rounds):
        a = ca[:, None] + wa[:, None] * offsets
        b = cb[:, None] + wb[:, None] * offsets
        ll = at(a.ravel(), np.repeat(b, zoom, axis=0), np.repeat(ridge, zoom))[0].reshape(len(ca), -1)
        k = np.argmax(ll, axis=1)
        better = ll[rows, k] >= best
        ca = np.where(better, a[rows, k // zoom], ca)
        cb = np.where(better, b[rows, k % zoom], cb)
        best = np.where(better, ll[rows, k], best)
        wa, wb = wa * 0.3, wb * 0.3
    k = int(np.argmax(best))
    _, phi, theta, ssq = at(ca[k:k + 1], cb[k:k + 1, None], ridge[k:k + 1])
    return float(phi[0, 0]), float(theta[0]), float(ssq[0, 0])


def fit_arma11(x: np.ndarray, rounds: int = 20, zoom: int = 9,
               starts: int = 6) -> tuple[float, float, float, float]:
    """Maximum-likelihood zero-mean ARMA(1,1): ``(phi, theta, sigma2, loglik)``.

    The likelihood of a near-white-noise series has narrow peaks close to
    the line ``theta = -phi`` and near the corners of the parameter square,
    so one local search is not enough.  Two grids cover the square: one in
    ``(atanh theta, atanh phi)``, which resolves the corners, and one in
    ``(atanh theta, phi + theta)``, which resolves the cancelling line.  The
    best points of each are refined by shrinking grids in their own
    coordinates.  Every grid needs one pass over the series for each
    ``theta``, not for each pair.
    """
    x = np.asarray(x, dtype=float)
    sums = _Arma11Sums(x)
    phi, theta, ssq = _search_arma11(sums.total, len(x), rounds, zoom, starts)
    if not ssq > SUMS_HOLD * sums.squares:
        def filtered(t: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return arma11_filter(x, p, np.broadcast_to(t[:, None], p.shape))
        phi, theta, _ = _search_arma11(filtered, len(x), rounds, zoom, starts)
    return phi, theta, *arma11_at(x, phi, theta)[:2]


def unbounded_likelihood(x: np.ndarray, size: float) -> bool:
    """Whether an ARMA(1,1) fits ``x`` without error: all values equal, or equal but for alternating signs.

    ``size`` is that of the numbers whose differences ``x`` holds; it sets the rounding error allowed."""
    error = 1e-12 * size
    return bool(np.ptp(x) <= error or np.ptp(x * (-1.0) ** np.arange(len(x))) <= error)


def _state_space(phi: np.ndarray, theta: np.ndarray):
    r = max(len(phi), len(theta) + 1)
    t = np.zeros((r, r))
    t[: len(phi), 0] = phi
    t[range(r - 1), range(1, r)] = 1.0
    rr = np.zeros(r)
    rr[0] = 1.0
    rr[1: len(theta) + 1] = theta
    q = np.outer(rr, rr)
    try:
        products = (t[:, None, :, None] * t[None, :, None, :]).reshape(r * r, r * r)
        p0 = np.linalg.solve(np.eye(r * r) - products, q.ravel()).reshape(r, r)
    except np.linalg.LinAlgError:
        return None
    return t, q, p0


def arma_loglik(x: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> tuple[float, float, np.ndarray]:
    """Exact concentrated log-likelihood of zero-mean ARMA(p, q).

    Returns ``(loglik, sigma2, standardised innovations)``; ``-inf`` when the
    parameters are not stationary.
    """
    if len(phi) and np.max(np.abs(np.roots(np.r_[1.0, -np.asarray(phi)]))) >= 1.0:
        return -math.inf, math.nan, np.array([])
    ss = _state_space(np.asarray(phi, float), np.asarray(theta, float))
    if ss is None:
        return -math.inf, math.nan, np.array([])
    t, q, p = ss
    r = t.shape[0]
    a = np.zeros(r)
    n = len(x)
    v_all = np.empty(n)
    f_all = np.empty(n)
    phi_pad = t[:, 0]
    i = 0
    while i < n:
        f = p[0, 0]
        if not f > 0:
            return -math.inf, math.nan, np.array([])
        v = x[i] - a[0]
        v_all[i], f_all[i] = v, f
        k = t @ p[:, 0] / f
        a = t @ a + k * v
        p_next = t @ p @ t.T + q - np.outer(k, k) * f
        i += 1
        if np.max(np.abs(p_next - p)) <= 1e-14 * max(1.0, f):
            p = p_next
            break
        p = p_next
    if i < n:
        # The filter has reached its steady state: the gain no longer changes,
        # so the rest is a fixed linear recursion on plain floats.
        f = float(p[0, 0])
        k = (t @ p[:, 0] / f).tolist()
        ph = phi_pad.tolist()
        st = a.tolist()
        for j in range(i, n):
            v = x[j] - st[0]
            v_all[j] = v
            a0 = st[0]
            st = [ph[m] * a0 + (st[m + 1] if m + 1 < r else 0.0) + k[m] * v for m in range(r)]
        f_all[i:] = f
    sigma2 = float(np.sum(v_all * v_all / f_all) / n)
    if not sigma2 > 0:
        return -math.inf, math.nan, np.array([])
    ll = -0.5 * n * (LOG_2PI + math.log(sigma2) + 1.0) - 0.5 * float(np.sum(np.log(f_all)))
    return ll, sigma2, v_all / np.sqrt(f_all * sigma2)


def _largest_root(coefs: np.ndarray) -> float:
    """Size of the largest root of ``z^k - c1 z^(k-1) - ... - ck``."""
    if len(coefs) > 2:
        return np.max(np.abs(np.roots(np.r_[1.0, -coefs])))
    half, last = (coefs[0] / 2.0, coefs[1]) if len(coefs) == 2 else (coefs[0] / 2.0, 0.0)
    inside = half * half + last
    return abs(half) + math.sqrt(inside) if inside >= 0 else math.sqrt(-last)


def _undo_ma(rows: np.ndarray, theta: np.ndarray) -> np.ndarray | None:
    """Each row divided by the polynomial ``1 + theta_1 B + ...`` in the lag ``B``; None if that is not invertible.

    ``1 / p(B)`` equals ``p(-B) / (p(B) p(-B))``, whose denominator is a polynomial in
    ``B^2``. Repeating this doubles the lags until they pass the end of the series, so
    a few shifted sums replace a recursion over all values.
    """
    p, lag, n, q = [1.0, *theta.tolist()], 1, rows.shape[1], len(theta)
    while lag < n and max(map(abs, p[1:]), default=0.0) > 1e-18:
        if any(abs(c) > math.comb(q, j) * (1.0 + 1e-9) for j, c in enumerate(p)):
            return None
        turned = [-c if j % 2 else c for j, c in enumerate(p)]
        out = rows.copy()
        for j in range(1, min(q, (n - 1) // lag) + 1):
            out[:, j * lag:] += turned[j] * rows[:, :-j * lag]
        rows, lag = out, 2 * lag
        p = [sum(p[i] * turned[2 * k - i] for i in range(max(0, 2 * k - q), min(q, 2 * k) + 1)) for k in range(q + 1)]
    return rows


def arma_fit_quality(x: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> tuple[float, float]:
    """Log-likelihood and innovation variance as in ``arma_loglik``, without a pass of the filter.

    Given the first state, all innovations follow from the series. What the first value
    leaves open of that state is integrated out.
    """
    phi, theta = np.asarray(phi, float), np.asarray(theta, float)
    n, p = len(x), len(phi)
    if p and _largest_root(phi) >= 1.0:
        return -math.inf, math.nan
    ss = _state_space(phi, theta)
    if ss is None or not ss[2][0, 0] > 0:
        return -math.inf, math.nan
    cov = ss[2]
    free = min(len(cov), n) - 1
    after = x[1:].copy()
    for i in range(1, min(p, n - 1) + 1):
        after[i - 1:] -= phi[i - 1] * x[:n - i]
    after[:free] -= cov[1:free + 1, 0] / cov[0, 0] * x[0]
    pulse = np.zeros(n - 1)
    pulse[:1] = 1.0
    undone = _undo_ma(np.array([after, pulse]), theta)
    if undone is None:
        return arma_loglik(x, phi, theta)[:2]
    e, pulse = undone
    ssq, logf = x[0] ** 2 / cov[0, 0] + e @ e, math.log(cov[0, 0])
    if free:
        moved = np.zeros((free, n - 1))
        for k in range(free):
            moved[k, k:] = pulse[:n - 1 - k]
        left = cov[1:free + 1, 1:free + 1] - np.outer(cov[1:free + 1, 0], cov[0, 1:free + 1]) / cov[0, 0]
        spread = np.eye(free) + moved @ moved.T @ left
        b = moved @ e
        ssq -= b @ left @ np.linalg.solve(spread, b)
        logf += np.linalg.slogdet(spread)[1]
    if not ssq > 0:
        return -math.inf, math.nan
    return -0.5 * n * (LOG_2PI + math.log(ssq / n) + 1.0) - 0.5 * logf, ssq / n


def _lagmat(x: np.ndarray, lags: int) -> np.ndarray:
    return np.column_stack([x[lags - j - 1: len(x) - j - 1] for j in range(lags)]) if lags else \
        np.empty((len(x) - lags, 0))


def hannan_rissanen(x: np.ndarray, p: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    """Regression estimates of ARMA(p, q): a long AR gives residuals, then
    ``x`` is regressed on its own lags and lagged residuals."""
    x = np.asarray(x, float)
    n = len(x)
    if p == 0 and q == 0:
        return np.array([]), np.array([])
    m = min(max(p, q) + 10, max(1, n // 4))
    y = x[m:]
    xa = _lagmat(x, m)
    ar = np.linalg.lstsq(xa, y, rcond=None)[0]
    resid = np.r_[np.zeros(m), y - xa @ ar]
    s = m + max(p, q)
    cols = [x[s - j: n - j] for j in range(1, p + 1)] + [resid[s - j: n - j] for j in range(1, q + 1)]
    if len(x) - s <= p + q:
        return np.zeros(p), np.zeros(q)
    beta = np.linalg.lstsq(np.column_stack(cols), x[s:], rcond=None)[0]
    phi, theta = beta[:p], beta[p:]
    return _shrink(phi), -_shrink(-theta)  # theta enters its polynomial with the other sign


def _shrink(c: np.ndarray) -> np.ndarray:
    """Pull coefficients inside the stationary (or invertible) region if needed."""
    c = np.asarray(c, float)
    for _ in range(50):
        if len(c) == 0 or np.max(np.abs(np.roots(np.r_[1.0, -c]))) < 0.98:
            return c
        c = c * 0.9
    return c * 0.0


def nelder_mead(f, x0: np.ndarray, step: float = 0.05, iters: int = 200, tol: float = 1e-9):
    """Minimise ``f`` from ``x0`` by the Nelder-Mead simplex method."""
    k = len(x0)
    pts = [np.asarray(x0, float)] + [np.asarray(x0, float) + step * np.eye(k)[i] for i in range(k)]
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol):
            break
        centre = np.mean(pts[:-1], axis=0)
        xr = centre + (centre - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centre + 2.0 * (centre - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centre + 0.5 * (pts[-1] - centre)
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (p - pts[0]) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
    i = int(np.argmin(vals))
    return pts[i], vals[i]


def fit_arma(x: np.ndarray, p: int, q: int, mean: bool, refine: bool = True, iters: int = 120):
    """ARMA(p, q) (with a mean when ``mean``) by exact likelihood.

    Starts from the regression estimates; with ``refine`` a simplex search
    improves them.  Returns ``(mu, phi, theta, sigma2, loglik)``.
    """
    x = np.asarray(x, float)
    mu0 = float(np.mean(x)) if mean else 0.0
    phi0, theta0 = hannan_rissanen(x - mu0, p, q)

    def unpack(v):
        mu = v[0] if mean else 0.0
        o = 1 if mean else 0
        return mu, v[o: o + p], v[o + p: o + p + q]

    def neg(v):
        mu, ph, th = unpack(v)
        if q and _largest_root(-th) >= 1.0:
            return math.inf
        ll = arma_fit_quality(x - mu, ph, th)[0]
        return -ll if np.isfinite(ll) else math.inf

    v0 = np.r_[[mu0] if mean else [], phi0, theta0]
    if len(v0) == 0:
        ll, s2, _ = arma_loglik(x, np.array([]), np.array([]))
        return 0.0, np.array([]), np.array([]), s2, ll
    best, val = (v0, neg(v0))
    if refine:
        scale = max(float(np.std(x)), 1e-8)
        cand, cval = nelder_mead(neg, v0, step=0.05, iters=iters)
        if mean:
            cand2, cval2 = nelder_mead(neg, np.r_[cand[0] + 0.1 * scale, cand[1:]], step=0.05, iters=iters // 2)
            if cval2 < cval:
                cand, cval = cand2, cval2
        if cval < val:
            best, val = cand, cval
    mu, ph, th = unpack(best)
    ll, s2, _ = arma_loglik(x - mu, ph, th)
    return float(mu), np.asarray(ph), np.asarray(th), s2, ll


def arma_forecast(x: np.ndarray, phi: np.ndarray, theta: np.ndarray, h: int) -> np.ndarray:
    """Minimum mean-square-error forecasts 1..h steps after the end of ``x`` (zero mean).

    The Kalman filter over all of ``x`` gives the predicted state one step
    ahead; further steps apply the transition alone.  Nothing after ``x`` is
    used.
    """
    phi = np.asarray(phi, float)
    theta = np.asarray(theta, float)
    if len(phi) == 0 and len(theta) == 0:
        return np.zeros(h)
    t, q, p = _state_space(phi, theta)
    a = np.zeros(t.shape[0])
    for y in x:
        f = p[0, 0]
        k = t @ p[:, 0] / f
        a = t @ a + k * (y - a[0])
        p = t @ p @ t.T + q - np.outer(k, k) * f
    out = np.empty(h)
    for i in range(h):
        out[i] = a[0]
        a = t @ a
    return out


def integrate(last_values: np.ndarray, diffs: np.ndarray, d: int) -> np.ndarray:
    """Undo ``d`` differences: forecasts of the d-th difference to levels."""
    levels = np.asarray(diffs, float)
    hist = np.asarray(last_values, float)
    for k in range(d, 0, -1):
        base = np.diff(hist, n=k - 1)[-1] if k > 1 else hist[-1]
        levels = base + np.cumsum(levels)
    return levels


def kpss(y: np.ndarray) -> float | None:
    """Level-stationarity KPSS statistic with ``floor(4 (n/100)^0.25)`` Bartlett lags.

    None when the series is constant (its long-run variance is zero).
    """
    y = np.asarray(y, float)
    n = len(y)
    if np.all(y == y[0]):
        return None
    e = y - y.mean()
    s = np.cumsum(e)
    lags = int(math.floor(4.0 * (n / 100.0) ** 0.25))
    s2 = float(e @ e) / n
    for j in range(1, lags + 1):
        s2 += 2.0 * (1.0 - j / (lags + 1.0)) * float(e[j:] @ e[:-j]) / n
    if s2 <= 0:
        return None
    return float(s @ s) / (n * n * s2)


# 5% critical value of the KPSS level-stationarity test.
KPSS_CRITICAL = 0.463


def choose_d(y: np.ndarray, max_d: int = 2) -> int:
    """Smallest number of differences after which KPSS accepts stationarity."""
    z = np.asarray(y, float)
    for d in range(max_d + 1):
        if len(z) < 3:
            return d
        stat = kpss(z)
        if stat is None or stat <= KPSS_CRITICAL:
            return d
        z = np.diff(z)
    return max_d


def stepwise_orders(x: np.ndarray, mean: bool, max_p: int = 5, max_q: int = 5):
    """Stepwise search over ``(p, q)`` by AIC, Hyndman-Khandakar style.

    Candidates are scored by the exact likelihood at their regression
    estimates; the search starts from (2,2), (0,0), (1,0), (0,1) and moves
    to neighbours while AIC falls.  Returns the trace ``[(p, q, aic)]`` and
    the chosen order.
    """
    seen: dict[tuple[int, int], float] = {}

    def aic(p, q):
        if (p, q) not in seen:
            mu = float(np.mean(x)) if mean else 0.0
            ph, th = hannan_rissanen(x - mu, p, q)
            ll = arma_fit_quality(x - mu, ph, th)[0]
            k = p + q + (1 if mean else 0) + 1
            seen[(p, q)] = -2.0 * ll + 2.0 * k if np.isfinite(ll) else math.inf
        return seen[(p, q)]

    starts = [(2, 2), (0, 0), (1, 0), (0, 1)]
    best = min(((aic(p, q), (p, q)) for p, q in starts if p <= max_p and q <= max_q))
    improved = True
    while improved:
        improved = False
        bp, bq = best[1]
        for dp, dq in [(-1, 0), (1, 0), (0, -1), (0, 1), (-1, -1), (1, 1), (-1, 1), (1, -1)]:
            p, q = bp + dp, bq + dq
            if 0 <= p <= max_p and 0 <= q <= max_q and (p, q) not in seen:
                if aic(p, q) < best[0]:
                    best = (aic(p, q), (p, q))
                    improved = True
    trace = [(p, q, a) for (p, q), a in seen.items()]
    return trace, best[1]


def forecast_std_errors(phi: np.ndarray, theta: np.ndarray, sigma2: float, h: int, d: int) -> np.ndarray:
    """Standard errors of the 1..h step level forecasts of an ARIMA(p, d, q).

    The level is a moving average of the innovations with weights psi of
    ``theta(B) / (phi(B) (1 - B)^d)``; the h-step error variance is
    ``sigma2 * sum_{j < h} psi_j^2``.
    """
    ar = np.r_[1.0, -np.asarray(phi, float)]
    for _ in range(d):
        ar = np.convolve(ar, [1.0, -1.0])
    a = -ar[1:]
    ma = np.asarray(theta, float)
    psi = np.zeros(h)
    for j in range(h):
        v = 1.0 if j == 0 else (ma[j - 1] if j - 1 < len(ma) else 0.0)
        for i in range(1, min(j, len(a)) + 1):
            v += a[i - 1] * psi[j - i]
        psi[j] = v
    return np.sqrt(sigma2 * np.cumsum(psi * psi))
