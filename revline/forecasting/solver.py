"""Fitting one series' model: design matrix and maximum a posteriori solve (NumPy).

This runs inside a Spark task on one series at a time. A daily series has at
most one row per calendar day, so its design matrix is a few thousand rows by
at most ~60 columns; the solve works on the small Gram matrix ``X'X``.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from revline.forecasting import config as cfg


def changepoint_positions(t: np.ndarray, n_changepoints: int) -> np.ndarray:
    """Trend change positions: ``S`` evenly spaced rows within the first 80 % of history.

    With ``c = floor(0.8 n)`` and ``S = max(0, min(n_changepoints, c - 1))``,
    change ``j`` sits at the ``t`` of sorted row ``round(j (c - 1) / S)``.
    """
    n = len(t)
    c = int(math.floor(n * cfg.CHANGEPOINT_RANGE))
    s = max(0, min(n_changepoints, c - 1))
    if s == 0:
        return np.zeros(0)
    rows = np.round(np.linspace(0, c - 1, s + 1)).astype(int)[1:]
    return t[rows]


def fourier_terms(days: np.ndarray, period: float, order: int) -> np.ndarray:
    """Columns ``sin(2 pi i d / P), cos(2 pi i d / P)`` for ``i = 1..order``, interleaved."""
    out = np.empty((len(days), 2 * order))
    for i in range(1, order + 1):
        angle = 2.0 * np.pi * i * days / period
        out[:, 2 * i - 2] = np.sin(angle)
        out[:, 2 * i - 1] = np.cos(angle)
    return out


def design_matrix(t: np.ndarray, days: np.ndarray, changepoints: np.ndarray,
                  seasonal: list[tuple[float, int]]) -> np.ndarray:
    """``[1, t, max(t - s_j, 0)..., Fourier terms...]``."""
    cols = [np.ones_like(t), t]
    cols.extend(np.maximum(t - s, 0.0) for s in changepoints)
    blocks = [np.column_stack(cols)]
    blocks.extend(fourier_terms(days, p, o) for p, o in seasonal)
    return np.hstack(blocks)


def _l1_objective(m: np.ndarray, c: np.ndarray, kappa: float, x: np.ndarray) -> float:
    return float(0.5 * x @ m @ x - c @ x + kappa * np.sum(np.abs(x)))


def lasso_active_set(m: np.ndarray, c: np.ndarray, kappa: float, x0: np.ndarray | None = None,
                     tol: float = 1e-12, max_iter: int = 1000) -> np.ndarray:
    """Exact minimiser of ``0.5 x'Mx - c'x + kappa |x|_1`` for positive definite ``M``.

    Feature-sign search: grow an active set from the coordinate whose gradient
    most violates optimality, solve the smooth problem on that set with fixed
    signs, and take the best point along the way at which a sign would flip.
    It ends in a finite number of steps with the exact solution, however
    correlated the columns are.
    """
    n = len(c)
    x = np.zeros(n) if x0 is None else x0.astype(float).copy()
    scale = max(1.0, float(np.max(np.abs(c))), kappa)
    for _ in range(max_iter):
        g = m @ x - c
        nz = x != 0.0
        if np.all(np.abs(g[nz] + kappa * np.sign(x[nz])) <= tol * scale * 1e3):
            viol = np.where(nz, -np.inf, np.abs(g) - kappa)
            i = int(np.argmax(viol))
            if viol[i] <= tol * scale * 1e3:
                return x
            theta = np.sign(x)
            theta[i] = -np.sign(g[i])
        else:
            theta = np.sign(x)
        act = np.flatnonzero(theta != 0.0)
        m_aa = m[np.ix_(act, act)]
        target = np.linalg.solve(m_aa, c[act] - kappa * theta[act])
        start = x[act]
        best, best_obj = target, _l1_objective(m_aa, c[act], kappa, target)
        step = target - start
        for j in range(len(act)):
            if start[j] != 0.0 and np.sign(target[j]) != np.sign(start[j]):
                a = start[j] / (start[j] - target[j])
                cand = start + a * step
                cand[j] = 0.0
                obj = _l1_objective(m_aa, c[act], kappa, cand)
                if obj < best_obj:
                    best, best_obj = cand, obj
        x_new = x.copy()
        x_new[act] = best
        x_new[np.abs(x_new) < 1e-15] = 0.0
        if np.array_equal(x_new, x):
            return x
        x = x_new
    return x


def _penalised_solve(g: np.ndarray, h: np.ndarray, precision: np.ndarray, delta_idx: np.ndarray,
                     sigma2: float, l1: float, delta0: np.ndarray) -> np.ndarray:
    """Minimise ``0.5 w'(G + s2 P)w - h'w + s2 * l1 * |w_delta|`` exactly.

    The unpenalised-in-L1 coefficients are eliminated in closed form, leaving a
    small problem in the trend changes alone.
    """
    p = len(h)
    q = g + sigma2 * np.diag(precision)
    if len(delta_idx) == 0:
        return np.linalg.solve(q, h)
    rest = np.setdiff1d(np.arange(p), delta_idx)
    q_rr = q[np.ix_(rest, rest)]
    q_rd = q[np.ix_(rest, delta_idx)]
    sol = np.linalg.solve(q_rr, np.column_stack([h[rest], q_rd]))
    solve_h, solve_d = sol[:, 0], sol[:, 1:]
    m = q[np.ix_(delta_idx, delta_idx)] - q_rd.T @ solve_d
    c = h[delta_idx] - q_rd.T @ solve_h
    delta = lasso_active_set(0.5 * (m + m.T), c, sigma2 * l1, delta0)
    w = np.empty(p)
    w[delta_idx] = delta
    w[rest] = solve_h - solve_d @ delta
    return w


def fit_map(x: np.ndarray, y: np.ndarray, n_delta: int, priors: bool = True,
            max_rounds: int = 100, products: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, float]:
    """Coefficients and noise scale of one series (``y`` already scaled).

    Columns of ``x`` are ``[m, k, delta_1..delta_S, seasonal...]``. With priors
    the negative log posterior is::

        n ln(sigma) + RSS / (2 sigma^2) + (m^2 + k^2) / (2 * 5^2)
        + sum |delta| / 0.05 + sum beta^2 / (2 * 10^2) + sigma^2 / (2 * 0.5^2)

    minimised by alternating an L1-penalised solve for the coefficients with the
    closed-form noise update ``sigma^2 = (sqrt(n^2 + 16 RSS) - n) / 8``.
    Without priors it is least squares with ``sigma^2 = RSS / n``. ``products`` are ``X'X`` and
    ``X'y`` if the caller has them.
    """
    n, p = x.shape
    if not priors:
        w, *_ = np.linalg.lstsq(x, y, rcond=None)
        r = y - x @ w
        return w, max(math.sqrt(float(r @ r) / n), cfg.SIGMA_FLOOR)
    g, h = products or (x.T @ x, x.T @ y)
    precision = np.full(p, 1.0 / cfg.SEASONALITY_PRIOR_SCALE ** 2)
    precision[:2] = 1.0 / cfg.TREND_PRIOR_SCALE ** 2
    delta_idx = np.arange(2, 2 + n_delta)
    precision[delta_idx] = 0.0
    l1 = 1.0 / cfg.CHANGEPOINT_PRIOR_SCALE
    sigma2_floor = cfg.SIGMA_FLOOR ** 2
    # Start from a lightly regularised least-squares fit.
    w = np.linalg.solve(g + np.diag(precision + (precision == 0) * 1e-6), h)
    r = y - x @ w
    sigma2 = max(float(r @ r) / n, sigma2_floor)
    delta = np.zeros(len(delta_idx))
    for _ in range(max_rounds):
        # Scaled by sigma^2: 0.5 w'(G + sigma^2 P)w - h'w + sigma^2 * l1 * |delta|.
        w = _penalised_solve(g, h, precision, delta_idx, sigma2, l1, delta)
        delta = w[delta_idx]
        r = y - x @ w
        rss = float(r @ r)
        new_sigma2 = max((math.sqrt(n * n + 16.0 * rss) - n) / 8.0, sigma2_floor)
        done = abs(new_sigma2 - sigma2) <= 1e-10 * max(sigma2, sigma2_floor)
        sigma2 = new_sigma2
        if done:
            break
    return w, math.sqrt(sigma2)


class Variant(NamedTuple):
    """One model of a series: the days it may see (numbers since 1970-01-01, both included) and its seasonal modes.

    Days may have fractions, as in hourly series.

    With under ``least_span`` days between the first and the last of them there is no model.
    """

    since: int | None = None
    until: int | None = None
    weekly: str = "on"
    yearly: str = "on"
    daily: str = "auto"
    least_span: int = 0

    def terms(self, days: np.ndarray) -> list[bool]:
        """Which of the seasonal terms the model has, given its days in order."""
        span, steps = days[-1] - days[0], np.diff(days)
        gap = steps[steps > 0].min()
        automatic = (span >= cfg.WEEKLY_MIN_SPAN and gap < cfg.WEEKLY_MAX_GAP, span >= cfg.YEARLY_MIN_SPAN,
                     span >= cfg.DAILY_MIN_SPAN and gap < cfg.DAILY_MAX_GAP)
        return [mode == "on" or mode == "auto" and bool(auto)
                for mode, auto in zip((self.weekly, self.yearly, self.daily), automatic)]


def fit_variants(days: np.ndarray, y: np.ndarray, variants: list[Variant], n_changepoints: int = cfg.MAX_CHANGEPOINTS,
                 priors: bool = True) -> list[dict]:
    """The model fields of every variant, in their order; ``status`` is ``too_short`` with fewer than two distinct days.

    Variants that see the same days share one design matrix and its products, and each is solved on its own columns.
    """
    order = np.argsort(days, kind="stable")
    days, y = days[order].astype(float), y[order].astype(float)
    found: dict[int, dict] = {}
    windows: dict[tuple[int, int], list[int]] = {}
    for i, v in enumerate(variants):
        start = 0 if v.since is None else int(np.searchsorted(days, v.since))
        end = len(days) if v.until is None else int(np.searchsorted(days, v.until, "right"))
        windows.setdefault((start, max(start, end)), []).append(i)
    for (start, end), members in windows.items():
        for i, model in zip(members, _fit_window(days[start:end], y[start:end], [variants[i] for i in members], n_changepoints, priors)):
            found[i] = model
    return [found[i] for i in range(len(variants))]


def _fit_window(days: np.ndarray, y: np.ndarray, variants: list[Variant], n_changepoints: int, priors: bool) -> list[dict]:
    n = len(y)
    short = {"n": n, "first_d": float(days[0]) if n else None, "last_d": float(days[-1]) if n else None,
             "status": "too_short", "y_scale": None, "k": None, "m": None, "sigma": None,
             "changepoints": [], "delta": [], "beta_weekly": [], "beta_yearly": [], "beta_daily": []}
    span = days[-1] - days[0] if n else 0
    if span == 0 or all(span < v.least_span for v in variants):
        return [dict(short) for _ in variants]
    y_scale = float(np.max(np.abs(y)))
    y_scale = y_scale if y_scale > 0 else 1.0
    y = y / y_scale
    t = (days - days[0]) / span
    cps = changepoint_positions(t, n_changepoints)
    wanted = [v.terms(days) for v in variants]
    # Columns of every seasonal term that some variant has, and where each term's columns lie.
    used = [(name, period, terms) for k, (name, period, terms) in enumerate(cfg.SEASONALITIES) if any(w[k] for w in wanted)]
    whole = design_matrix(t, days, cps, [(period, terms) for _, period, terms in used])
    trend = 2 + len(cps)
    ends = trend + np.cumsum([0] + [2 * terms for *_, terms in used])
    place = {name: np.arange(a, b) for (name, *_), a, b in zip(used, ends, ends[1:])}
    products = (whole.T @ whole, whole.T @ y) if priors else None
    out = []
    for v, on in zip(variants, wanted):
        if span < v.least_span:
            out.append(dict(short))
            continue
        names = [name for (name, *_), has in zip(cfg.SEASONALITIES, on) if has]
        cols = np.concatenate([np.arange(trend), *(place[name] for name in names)])
        x, own = whole, products
        if len(cols) < whole.shape[1]:
            x = whole[:, cols]
            own = (products[0][np.ix_(cols, cols)], products[1][cols]) if priors else None
        w, sigma = fit_map(x, y, len(cps), priors, products=own)
        model = short | {"status": "ok", "y_scale": y_scale, "m": float(w[0]), "k": float(w[1]), "sigma": float(sigma),
                         "changepoints": [float(c) for c in cps], "delta": [float(c) for c in w[2:trend]]}
        at = trend
        for name in names:
            model[f"beta_{name}"] = [float(c) for c in w[at:at + len(place[name])]]
            at += len(place[name])
        out.append(model)
    return out


def fit_series(days: np.ndarray, y: np.ndarray, weekly: bool, yearly: bool, daily: bool,
               n_changepoints: int, priors: bool) -> dict:
    """Fit one series given its day numbers (days since 1970-01-01) and values; see :func:`fit_variants`."""
    modes = ["on" if term else "off" for term in (weekly, yearly, daily)]
    return fit_variants(days, y, [Variant(None, None, *modes)], n_changepoints, priors)[0]
