"""Alert rules evaluated continuously over a stream of metric samples.

Samples are grouped by series and processed with ``applyInPandasWithState``.
Each series keeps, in checkpointed state, only the samples still needed by
future evaluations (one lookback window), the next evaluation time to emit,
and the start of its current run of true evaluations.

A sample more than the lateness allowance behind the greatest sample time of
earlier micro-batches is dropped by the watermark. An evaluation at ``t`` is
emitted once ``t`` is below the watermark, because any later sample at or
before ``t`` would be dropped; it is therefore emitted exactly once and never
revised. An event-time timeout wakes idle series when the watermark moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitchlake.operators.alerts import DEFAULT_RULES, EVALUATION_INTERVAL, LOOKBACK, AlertRule
from pitchlake.operators.timeseries import epoch_seconds
from pitchlake.schemas import ALERT_COLUMNS, ALERT_STATES
from pitchlake.session import ship_package

# Samples of this metric carry no rule; they only advance event time, so a
# source can move the watermark (and flush pending evaluations) when idle.
HEARTBEAT_METRIC = "watermark_heartbeat"

_STATE_SCHEMA = ("ts_us array<bigint>, vals array<double>, next_t bigint, "
                 "since array<bigint>, last_true array<bigint>")
_US = 1_000_000


def _gauge_value(ts: np.ndarray, vals: np.ndarray, t_us: int, lookback_us: int):
    idx = np.searchsorted(ts, t_us, side="right") - 1
    if idx >= 0 and ts[idx] >= t_us - lookback_us:
        return float(vals[idx])
    return None


def _increase(ts: np.ndarray, vals: np.ndarray, t_us: int, window: int):
    lo = np.searchsorted(ts, t_us - window * _US, side="left")
    hi = np.searchsorted(ts, t_us, side="right")
    w_ts, w_v = ts[lo:hi], vals[lo:hi]
    n = len(w_ts)
    if n < 2:
        return None
    diffs = np.where(w_v[1:] >= w_v[:-1], w_v[1:] - w_v[:-1], w_v[1:])
    delta = float(diffs.sum())
    span = (int(w_ts[-1]) - int(w_ts[0])) / _US
    gap = span / (n - 1)
    head = (int(w_ts[0]) - (t_us - window * _US)) / _US
    tail = (t_us - int(w_ts[-1])) / _US
    head = gap / 2.0 if head >= gap * 1.1 else head
    tail = gap / 2.0 if tail >= gap * 1.1 else tail
    first = float(w_v[0])
    if delta > 0.0 and first >= 0.0:
        head = min(head, span * first / delta)
    return delta * (span + head + tail) / span


def _holds(rule: AlertRule, value: float) -> bool:
    return value > rule.threshold if rule.op == ">" else value == rule.threshold


def make_evaluator(rules=DEFAULT_RULES, start_s: int | None = None, end_s: int = 2 ** 40,
                   interval: int = EVALUATION_INTERVAL):
    """The per-series state function for ``applyInPandasWithState``.

    Without ``start_s`` a series is evaluated from its first sample on. Every rule has a hold state
    of its own; -1 stands for none.
    """
    by_metric = {}
    for rule in rules:
        by_metric.setdefault(rule.metric, []).append(rule)
    keep_us = max([LOOKBACK] + [r.window for r in rules]) * _US

    def evaluate(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        metric, job, instance = key
        if state.exists:
            ts_list, val_list, next_t, since, last_true = state.get
            ts_list, val_list = list(ts_list), list(val_list)
        else:
            ts_list, val_list, next_t, since, last_true = [], [], None, [], []
        for pdf in batches:
            ts_list.extend(pdf["ts_us"].astype("int64").tolist())
            val_list.extend(pdf["value"].astype("float64").tolist())
        frame = pd.DataFrame({"ts": ts_list, "v": val_list}).drop_duplicates("ts").sort_values("ts")
        ts, vals = frame["ts"].to_numpy(dtype="int64"), frame["v"].to_numpy(dtype="float64")

        rules_here = [r for r in by_metric.get(metric, []) if r.job is None or r.job == job]
        if not rules_here:
            if state.exists:
                state.remove()
            return
        if next_t is None:
            begin_s = start_s if start_s is not None or not len(ts) else int(ts[0]) // _US
            next_t = -(-(begin_s or 0) // interval) * interval
        since, last_true = (list(x) or [-1] * len(rules_here) for x in (since, last_true))
        watermark_ms = state.getCurrentWatermarkMs()
        # Evaluations strictly below the watermark can no longer change.
        horizon = min(end_s, ((watermark_ms - 1) // (interval * 1000)) * interval)
        rows = []
        t = next_t
        while t <= horizon:
            t_us = t * _US
            for k, rule in enumerate(rules_here):
                if rule.kind == "gauge":
                    value = _gauge_value(ts, vals, t_us, LOOKBACK * _US)
                else:
                    value = _increase(ts, vals, t_us, rule.window)
                if value is None or not _holds(rule, value):
                    since[k] = last_true[k] = -1
                    if value is not None:
                        rows.append((rule.name, rule.severity, rule.summary, job, instance, t, value,
                                     "inactive", None))
                    continue
                if last_true[k] == -1 or last_true[k] != t - interval:
                    since[k] = t
                last_true[k] = t
                state_name = "firing" if t - since[k] >= rule.hold else "pending"
                rows.append((rule.name, rule.severity, rule.summary, job, instance, t, value,
                             state_name, since[k]))
            t += interval
        next_t = t
        keep = ts >= (next_t * _US - keep_us - interval * _US)
        if next_t > end_s:
            state.remove()
        else:
            state.update((ts[keep].tolist(), vals[keep].tolist(), next_t, since, last_true))
            state.setTimeoutTimestamp(next_t * 1000 + 1)
        if rows:
            out = pd.DataFrame(rows, columns=ALERT_COLUMNS)
            out["ts"] = pd.to_datetime(out["ts"], unit="s", utc=True)
            out["active_since"] = pd.to_datetime(out["active_since"], unit="s", utc=True)
            yield out

    return evaluate


def stream_alert_states(samples: DataFrame, rules=DEFAULT_RULES, start=None, end=None,
                        lateness: str = "30 minutes",
                        interval: int = EVALUATION_INTERVAL) -> DataFrame:
    """Streaming alert states, emitted once per series and evaluation (append mode)."""
    ship_package(samples.sparkSession)
    start_s = epoch_seconds(start) if start is not None else None
    end_s = epoch_seconds(end) if end is not None else 2 ** 40
    metrics = sorted({r.metric for r in rules})
    wanted = F.col("metric").isin(metrics) & F.col("value").isNotNull()
    for rule in rules:
        if rule.job is not None:
            wanted = wanted & ((F.col("metric") != F.lit(rule.metric)) | (F.col("job") == F.lit(rule.job)))
    wanted = wanted | (F.col("metric") == F.lit(HEARTBEAT_METRIC))
    prepared = (samples.where(wanted).withWatermark("ts", lateness)
                .select("metric", "job", "instance", "ts", "value",
                        F.unix_micros("ts").alias("ts_us")))
    return prepared.groupBy("metric", "job", "instance").applyInPandasWithState(
        make_evaluator(rules, start_s, end_s, interval), ALERT_STATES, _STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)
