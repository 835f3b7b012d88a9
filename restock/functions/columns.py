"""Column names that carry meaning, and the default model grid.

Forecast, feature and target names encode the horizon and quantile, so they are
part of the public contract of every table the library reads or writes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# Default horizons (days ahead) and quantiles of the forecast grid.
HORIZONS: tuple[int, ...] = (7, 14, 21)
QUANTILES: tuple[float, ...] = (0.1, 0.5, 0.9)
# Default trailing windows (days) and their statistics.
WINDOWS: tuple[int, ...] = (7, 14, 21)
STATISTICS: tuple[str, ...] = ("avg", "q10", "q50", "q90")

# Order status codes that count as a sale.
SOLD_STATUSES: tuple[int, ...] = (1, 3, 4, 5, 6)


def quantile_label(q: float) -> int:
    """Percent label of a quantile: 0.1 -> 10. Rounds, so 0.29 is 29, not 28."""
    if not 0.0 < q < 1.0:
        raise ValueError(f"quantile must lie strictly between 0 and 1, got {q}")
    label = int(round(q * 100))
    if abs(label - q * 100) > 1e-9:
        raise ValueError(f"quantile {q} has no whole-percent label")
    return label


def pred_col(horizon: int, q: float) -> str:
    """Name of a forecast column: pred_7d_q10."""
    return f"pred_{int(horizon)}d_q{quantile_label(q)}"


def target_col(horizon: int) -> str:
    """Name of a forward target: next_7d."""
    return f"next_{int(horizon)}d"


def feature_col(column: str, days: int, stat: str) -> str:
    """Name of a rolling feature: qty_7d_avg, qty_7d_q10."""
    return f"{column}_{int(days)}d_{stat}"


def forecast_columns(horizons: Sequence[int] = HORIZONS,
                     quantiles: Sequence[float] = QUANTILES) -> list[str]:
    """The forecast columns, quantile-major: all q10 columns first, each by horizon."""
    names = [pred_col(h, q) for q in quantiles for h in horizons]
    if len(set(names)) != len(names):
        raise ValueError(f"forecast grid has colliding column names: {names}")
    return names


def default_feature_columns(column: str = "qty", windows: Iterable[int] = WINDOWS) -> list[str]:
    """The twelve default feature names, window-major: qty_7d_avg, qty_7d_q10, ..."""
    return [feature_col(column, n, s) for n in windows for s in STATISTICS]


def model_inputs(column: str = "qty") -> list[str]:
    """Default model inputs: price, qty and the twelve rolling features."""
    return ["price", column, *default_feature_columns(column)]
