"""Rolling features and forward targets over a product-by-day panel.

Windows count panel rows of one product in date order: on a gap-free panel,
N rows are N days. A window value exists only when all N inputs are present.

All features of all specs go into one projection over one window specification
(partition by product, order by day), so Spark plans a single exchange, a
single sort and a single window stage for the whole feature set. Exact
quantiles come from one array of lagged values per column, sliced and sorted
per window length; this keeps the work in the JVM and avoids the per-row
aggregation buffers of ``percentile`` over a frame. Windows of more than
``LAGGED_DAYS`` days gather only the values that aren't 0, few as most products don't sell
every day; the zeros between them are counted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock.functions.columns import HORIZONS, WINDOWS, feature_col, quantile_label, target_col
from restock.functions.expressions import sorted_array_quantile, sparse_quantile

LAGGED_DAYS = 30
STAT_FUNCTIONS = ("avg", "quantile")


@dataclass(frozen=True)
class FeatureSpec:
    """A trailing-window statistic: mean or exact quantile of ``column`` over ``days`` rows."""

    column: str
    days: int
    function: str
    percent: float | None = None

    def __post_init__(self):
        if self.function not in STAT_FUNCTIONS:
            raise ValueError(f"unknown feature function {self.function!r}; expected one of {STAT_FUNCTIONS}")
        if int(self.days) < 1:
            raise ValueError(f"window length must be at least 1, got {self.days}")
        if self.function == "quantile":
            if self.percent is None or not 0 <= self.percent <= 100:
                raise ValueError(f"quantile feature needs a percent in [0, 100], got {self.percent}")


@dataclass(frozen=True)
class TargetSpec:
    """Sum of ``column`` over the ``days`` rows after the current one."""

    column: str
    days: int


def default_feature_specs(column: str = "qty", windows: Sequence[int] = WINDOWS) -> dict[str, FeatureSpec]:
    """Mean and 10th/50th/90th percentiles over each window: twelve features by default."""
    specs: dict[str, FeatureSpec] = {}
    for n in windows:
        specs[feature_col(column, n, "avg")] = FeatureSpec(column, n, "avg")
        for pct in (10, 50, 90):
            specs[feature_col(column, n, f"q{pct}")] = FeatureSpec(column, n, "quantile", pct)
    return specs


def default_target_specs(column: str = "qty", horizons: Sequence[int] = HORIZONS) -> dict[str, TargetSpec]:
    return {target_col(h): TargetSpec(column, h) for h in horizons}


def as_feature_specs(specs: Mapping[str, FeatureSpec | tuple]) -> dict[str, FeatureSpec]:
    """Accept ``name -> FeatureSpec`` or ``name -> (column, days, function, percent)``."""
    out = {}
    for name, spec in specs.items():
        out[name] = spec if isinstance(spec, FeatureSpec) else FeatureSpec(*spec)
    return out


def as_target_specs(specs: Mapping[str, TargetSpec | tuple]) -> dict[str, TargetSpec]:
    out = {}
    for name, spec in specs.items():
        out[name] = spec if isinstance(spec, TargetSpec) else TargetSpec(*spec)
    return out


def _window(key: str, order: str):
    return Window.partitionBy(key).orderBy(order)


def _lag_arrays(specs: dict[str, FeatureSpec], w) -> dict[str, Column]:
    """One array of the last L values per column (current row first), L = its longest quantile window.

    Missing values are 0, as arrays without NULLs sort much faster; windows with any have no quantiles.
    """
    longest: dict[str, int] = {}
    for spec in specs.values():
        if spec.function == "quantile" and spec.days <= LAGGED_DAYS:
            longest[spec.column] = max(longest.get(spec.column, 0), int(spec.days))
    return {c: F.array(*[F.coalesce(F.lag(c, k).over(w), F.lit(0)) for k in range(n)]) for c, n in longest.items()}


def _not_zero(column: str, frame) -> Column:
    """The values of a frame that aren't 0, ascending."""
    return F.array_sort(F.collect_list(F.when(F.col(column) != 0, F.col(column))).over(frame))


def _quantile(ordered: Column, n: int, percent: float) -> Column:
    """A quantile of a window of ``n`` days from its ordered values, without the zeros if it is a long one."""
    return (sorted_array_quantile if n <= LAGGED_DAYS else sparse_quantile)(ordered, n, percent / 100.0)


def _since(running: str, n: int, w) -> Column:
    """What a running total gained over the ``n`` rows up to the current one."""
    return F.col(running) - F.lag(running, n, 0).over(w)


def _ahead(running: str, n: int, w) -> Column:
    """What a running total gains over the next ``n`` rows; NULL when fewer follow."""
    return F.lead(running, int(n)).over(w) - F.col(running)


def _sorted_name(column: str, n: int) -> str:
    return f"__sorted_{column}_{n}"


def feature_columns(specs: Mapping[str, FeatureSpec | tuple], key: str = "sku_id",
                    order: str = "day") -> list[Column]:
    """Window expressions for ``specs``, named by their keys (single projection form).

    Means use a sliding frame; quantiles sort a slice of one shared lag array.
    :func:`add_feature_columns` is the faster two-step form for DataFrames.
    """
    specs = as_feature_specs(specs)
    w = _window(key, order)
    lags = _lag_arrays(specs, w)
    out = []
    for name, spec in specs.items():
        n = int(spec.days)
        frame = w.rowsBetween(1 - n, 0)
        complete = F.count(spec.column).over(frame) == n
        if spec.function == "avg":
            value = F.avg(spec.column).over(frame)
        else:
            ordered = F.sort_array(F.slice(lags[spec.column], 1, n)) if n <= LAGGED_DAYS else _not_zero(spec.column, frame)
            value = _quantile(ordered, n, spec.percent)
        out.append(F.when(complete, value.cast("double")).alias(name))
    return out


def add_feature_columns(df: DataFrame, specs: Mapping[str, FeatureSpec | tuple], key: str = "sku_id",
                        order: str = "day", targets: Mapping[str, TargetSpec | tuple] | None = None,
                        complete_only: bool = False) -> DataFrame:
    """Append feature (and target) columns after one exchange and one sort.

    The window stage computes the lag arrays, completeness counts, means and
    targets; a projection then sorts each (column, window length) slice once and
    a last projection reads every quantile of that length from the same sorted
    array, instead of sorting once per quantile. With ``complete_only``, rows
    lacking any window or target are dropped on the cheap completeness flags,
    before any sorting. Sums of whole numbers over up to ``LAGGED_DAYS`` rows are
    differences of running totals.
    """
    specs, targets = as_feature_specs(specs), as_target_specs(targets or {})
    w = _window(key, order)
    counted = {s.column for s in [*specs.values(), *targets.values()] if isinstance(df.schema[s.column].dataType, T.IntegralType)}
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    df = df.select("*", *[F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(f"__total_{c}") for c in counted],
                   *[F.count(c).over(upto).alias(f"__known_{c}") for c in counted])
    lags = _lag_arrays(specs, w)
    lag_names = {c: f"__lags_{c}" for c in lags}
    window_cols = [arr.alias(lag_names[c]) for c, arr in lags.items()]
    complete_names, sorted_needed, gathered = {}, {}, set()
    for name, spec in specs.items():
        n = int(spec.days)
        frame = w.rowsBetween(1 - n, 0)
        cname = f"__complete_{spec.column}_{n}"
        if cname not in complete_names.values():
            known = _since(f"__known_{spec.column}", n, w) if spec.column in counted and n <= LAGGED_DAYS else F.count(spec.column).over(frame)
            window_cols.append((known == n).alias(cname))
        complete_names[name] = cname
        if spec.function == "avg" and spec.column in counted and n <= LAGGED_DAYS:
            window_cols.append((_since(f"__total_{spec.column}", n, w) / n).alias(f"__avg_{name}"))
        elif spec.function == "avg":
            window_cols.append(F.avg(spec.column).over(frame).cast("double").alias(f"__avg_{name}"))
        elif n <= LAGGED_DAYS:
            sorted_needed[_sorted_name(spec.column, n)] = (spec.column, n)
        elif _sorted_name(spec.column, n) not in gathered:
            gathered.add(_sorted_name(spec.column, n))
            window_cols.append(_not_zero(spec.column, frame).alias(_sorted_name(spec.column, n)))
    for name, target in targets.items():
        if target.column in counted:
            window_cols.append(F.when(_ahead(f"__known_{target.column}", target.days, w) == int(target.days),
                                      _ahead(f"__total_{target.column}", target.days, w).cast("double")).alias(name))
        else:
            window_cols += target_columns({name: target}, key, order)
    staged = df.select("*", *window_cols)
    if complete_only:
        cond = F.lit(True)
        for cname in set(complete_names.values()):
            cond = cond & F.col(cname)
        for tname in targets:
            cond = cond & F.col(tname).isNotNull()
        staged = staged.where(cond)
    staged = staged.select("*", *[F.sort_array(F.slice(F.col(lag_names[c]), 1, n)).alias(sname)
                                  for sname, (c, n) in sorted_needed.items()])
    finals = []
    for name, spec in specs.items():
        n = int(spec.days)
        if spec.function == "avg":
            value = F.col(f"__avg_{name}")
        else:
            value = _quantile(F.col(_sorted_name(spec.column, n)), n, spec.percent)
        finals.append(F.when(F.col(complete_names[name]), value.cast("double")).alias(name))
    target_names = list(targets)
    keep = [c for c in staged.columns if not c.startswith("__") and c not in target_names]
    return staged.select(*keep, *finals, *target_names)


def target_columns(specs: Mapping[str, TargetSpec | tuple], key: str = "sku_id", order: str = "day") -> list[Column]:
    """Forward sums over rows t+1 .. t+N; NULL when fewer than N rows follow."""
    w = _window(key, order)
    out = []
    for name, spec in as_target_specs(specs).items():
        n = int(spec.days)
        frame = w.rowsBetween(1, n)
        out.append(F.when(F.count(spec.column).over(frame) == n,
                          F.sum(spec.column).over(frame).cast("double")).alias(name))
    return out


def lagged_sum_columns(specs: Mapping[str, TargetSpec | tuple], key: str = "sku_id",
                       order: str = "day") -> list[Column]:
    """Trailing sums over rows t-N .. t-1, the current row excluded; NULL when fewer than N precede."""
    w = _window(key, order)
    out = []
    for name, spec in as_target_specs(specs).items():
        n = int(spec.days)
        frame = w.rowsBetween(-n, -1)
        out.append(F.when(F.count(spec.column).over(frame) == n,
                          F.sum(spec.column).over(frame).cast("double")).alias(name))
    return out


def add_features(panel: DataFrame, specs: Mapping[str, FeatureSpec | tuple] | None = None,
                 targets: Mapping[str, TargetSpec | tuple] | None = None,
                 key: str = "sku_id", order: str = "day") -> DataFrame:
    """Append feature and target columns to ``panel`` in one window stage."""
    specs = default_feature_specs() if specs is None else specs
    return add_feature_columns(panel, specs, key, order, targets)


def rolling_mean(panel: DataFrame, days: int = 7, column: str = "qty") -> DataFrame:
    name = feature_col(column, days, "avg")
    return add_features(panel, {name: FeatureSpec(column, days, "avg")}).select("sku_id", "day", name)


def rolling_quantiles(panel: DataFrame, days: int = 7, quantiles: Sequence[float] = (0.1, 0.5, 0.9),
                      column: str = "qty") -> DataFrame:
    specs = {feature_col(column, days, f"q{quantile_label(q)}"): FeatureSpec(column, days, "quantile",
                                                                           quantile_label(q))
             for q in quantiles}
    return add_features(panel, specs).select("sku_id", "day", *specs)


def forward_targets(panel: DataFrame, horizons: Sequence[int] = HORIZONS, column: str = "qty") -> DataFrame:
    specs = default_target_specs(column, horizons)
    return panel.select("sku_id", "day", *target_columns(specs))


def lagged_sum(panel: DataFrame, days: int = 3, column: str = "qty") -> DataFrame:
    name = f"prev_{int(days)}d"
    return panel.select("sku_id", "day", *lagged_sum_columns({name: TargetSpec(column, days)}))


def feature_set(panel: DataFrame, specs: Mapping[str, FeatureSpec | tuple] | None = None) -> DataFrame:
    """Panel key, qty and the (default twelve) rolling features."""
    specs = default_feature_specs() if specs is None else as_feature_specs(specs)
    return add_feature_columns(panel.select("sku_id", "day", "qty"), specs)


def training_set(panel: DataFrame, specs: Mapping[str, FeatureSpec | tuple] | None = None,
                 targets: Mapping[str, TargetSpec | tuple] | None = None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Model-ready rows: features and forward targets, keeping rows where all are defined.

    With the defaults each product loses its first 20 and last 21 dates.
    ``keep`` names extra panel columns (such as ``price``) to carry along.
    """
    specs = default_feature_specs() if specs is None else as_feature_specs(specs)
    targets = default_target_specs() if targets is None else as_target_specs(targets)
    return add_feature_columns(panel.select("sku_id", "day", *keep, "qty"), specs, targets=targets,
                               complete_only=True)
