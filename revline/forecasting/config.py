"""Model settings and the fixed shape of the trend-plus-seasonality model.

The model, per series, on ``t`` in [0, 1] over the history span and ``d`` = days
since 1970-01-01::

    y / y_scale = m + k*t + sum_j delta_j * max(t - s_j, 0)
                  + sum over enabled seasonalities of Fourier terms in d

with Laplace priors on the trend changes ``delta`` and normal priors on the
other coefficients, fitted by maximum a posteriori.
"""

from __future__ import annotations

from dataclasses import dataclass

# Seasonal terms: (name, period in days, Fourier order).
WEEKLY = ("weekly", 7.0, 3)
YEARLY = ("yearly", 365.25, 10)
DAILY = ("daily", 1.0, 4)
SEASONALITIES = (WEEKLY, YEARLY, DAILY)

# Automatic seasonality thresholds, in days.
WEEKLY_MIN_SPAN, WEEKLY_MAX_GAP = 14, 7
YEARLY_MIN_SPAN = 730
DAILY_MIN_SPAN, DAILY_MAX_GAP = 2, 1

# Prior scales: trend changes (Laplace), seasonal coefficients and the base
# level and slope (normal), and the noise scale (half-normal).
CHANGEPOINT_PRIOR_SCALE = 0.05
SEASONALITY_PRIOR_SCALE = 10.0
TREND_PRIOR_SCALE = 5.0
SIGMA_PRIOR_SCALE = 0.5

# Changepoints are placed within the first part of the history only.
CHANGEPOINT_RANGE = 0.8
MAX_CHANGEPOINTS = 25

# The noise scale is kept above this value (in units of y_scale), since a
# perfect fit would otherwise drive it to zero.
SIGMA_FLOOR = 1e-4


@dataclass(frozen=True)
class ModelConfig:
    """Which terms a fit uses.

    ``weekly``, ``yearly`` and ``daily`` are ``"on"``, ``"off"`` or ``"auto"``
    (decided per series from its span and spacing). ``priors=False`` gives
    plain least squares with the noise variance ``RSS / n``.
    """

    weekly: str = "on"
    yearly: str = "on"
    daily: str = "auto"
    n_changepoints: int = MAX_CHANGEPOINTS
    priors: bool = True

    def __post_init__(self):
        for mode in (self.weekly, self.yearly, self.daily):
            if mode not in ("on", "off", "auto"):
                raise ValueError(f"seasonality mode must be on, off or auto, not {mode!r}")
        if not 0 <= self.n_changepoints <= MAX_CHANGEPOINTS:
            # Scoring reads at most MAX_CHANGEPOINTS trend changes per model.
            raise ValueError(f"n_changepoints must be between 0 and {MAX_CHANGEPOINTS}")


AUTOMATIC = ModelConfig(weekly="auto", yearly="auto", daily="auto")
DASHBOARD = ModelConfig(weekly="on", yearly="on", daily="auto")
WEEKDAY_TREND = ModelConfig(weekly="on", yearly="off", daily="off", n_changepoints=0, priors=False)
