"""Order anomaly scoring, to detect errors that fixed range checks miss."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from larder.reports.sales import order_line_totals
from larder.session import materialize


class Signal(NamedTuple):
    """An order metric, compared within a peer group of orders with similar `peers_by` values."""

    value: str
    peers_by: str = "NULL"


# Values are compared on the asinh scale, which is log-like but also handles zero and negatives.
SIGNALS = {
    "basket_value": Signal("asinh(total_basket_value)"),
    "distance": Signal("asinh(delivery_distance_line_meters / 100)"),
    "lines": Signal("asinh(lines)"),
    "units": Signal("asinh(units)"),
    "service_fee": Signal("asinh(service_fee)", peers_by="total_basket_value"),
    "courier_fee": Signal(
        "asinh(courier_base_fee)", peers_by="delivery_distance_line_meters"
    ),
    "value_against_lines": Signal("asinh(total_basket_value) - asinh(computed_value)"),
}

# Values in a band differ by about an eighth at most, so ten-digit values need under 400 bands.
BANDS_PER_UNIT = 8
# Prior strength: the global baseline counts as this many orders in a peer group's baseline.
PRIOR_PEERS = 10

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Some signals are nearly constant within a peer group; this floor avoids flagging rounding noise.
MIN_SPREAD = 0.02


def score_order_anomalies(
    order_fact: DataFrame, lines: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Score each order by the largest absolute robust z-score among its signals.

    Fees are compared among orders of similar value or distance, so the fee schedule need not be
    known. Scores use the median and interquartile range, because outliers would inflate a standard
    deviation and mask themselves. Each signal gets a signed `<signal>_z` column, null where an
    input is missing. `main_signal` names the largest, and `is_anomaly` flags scores of at least
    `threshold`.
    """
    signal_exprs = [
        f"struct({value} AS value, floor({BANDS_PER_UNIT} * asinh({peers_by})) AS band) AS {name}"
        for name, (value, peers_by) in SIGNALS.items()
    ]
    orders_with_totals = order_fact.join(order_line_totals(lines), "order_id", "left")
    signals = materialize(orders_with_totals.selectExpr("order_id", *signal_exprs))
    baselines = _compute_baselines(signals)
    with_baselines = signals.withColumns(
        {f"{name}_norm": expr(_peer_baseline_sql(name, baselines)) for name in SIGNALS}
    )
    z_score_exprs = [
        f"round(({name}.value - {name}_norm.median) / {name}_norm.spread, 3) AS {name}_z"
        for name in SIGNALS
    ]
    magnitudes_sql = ", ".join(
        f"struct(abs({name}_z) AS size, '{name}' AS signal)" for name in SIGNALS
    )
    return (
        with_baselines.selectExpr("order_id", *z_score_exprs)
        .withColumn("largest", expr(f"greatest({magnitudes_sql})"))
        .selectExpr(
            "order_id",
            "coalesce(largest.size, 0) AS anomaly_score",
            "if(largest.size > 0, largest.signal, NULL) AS main_signal",
            f"coalesce(largest.size >= {threshold}, false) AS is_anomaly",
            *[f"{name}_z" for name in SIGNALS],
        )
    )


def _compute_baselines(signals: DataFrame) -> list[Row]:
    """Compute each signal's median and spread per band. A null band holds the global baseline."""
    stack_rows = [f"'{name}', bigint(NULL), {name}.value" for name in SIGNALS]
    stack_rows += [
        f"'{name}', {name}.band, nvl2({name}.band, {name}.value, NULL)"
        for name in SIGNALS
    ]
    return (
        signals.selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (signal, band, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("signal", "band")
        .agg(
            expr("count(*) AS peers"),
            expr("percentile_approx(value, array(0.25, 0.5, 0.75), 500) AS q"),
        )
        .selectExpr(
            "signal",
            "band",
            "peers",
            "q[1] AS median",
            f"greatest((q[2] - q[0]) / {NORMAL_IQR}, {MIN_SPREAD}) AS spread",
        )
        .collect()
    )


def _peer_baseline_sql(signal: str, baselines: list[Row]) -> str:
    """Build SQL for an order's peer baseline. Smaller groups shrink more towards the global one."""
    by_band = {
        baseline.band: baseline for baseline in baselines if baseline.signal == signal
    }
    global_baseline = by_band.pop(None, Row(peers=0, median=0.0, spread=1.0))

    def shrunk_baseline_sql(baseline: Row) -> str:
        weight = baseline.peers / (baseline.peers + PRIOR_PEERS)
        median = weight * baseline.median + (1 - weight) * global_baseline.median
        spread = weight * baseline.spread + (1 - weight) * global_baseline.spread
        return f"struct({median}D AS median, {spread}D AS spread)"

    if not by_band:
        return shrunk_baseline_sql(global_baseline)
    entries = ", ".join(
        f"{band}L, {shrunk_baseline_sql(baseline)}"
        for band, baseline in by_band.items()
    )
    return f"coalesce(try_element_at(map({entries}), {signal}.band), {shrunk_baseline_sql(global_baseline)})"
