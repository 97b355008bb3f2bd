"""Pre-aggregate rewards by segment of the requested windows, for the hex and network reports."""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame

from blocktally.functions.units import exact_sum
from blocktally.ledger.earnings import sum_rewards_by_gateway
from blocktally.operators.segments import Spans
from blocktally.storage import checkpoint


@dataclass(frozen=True)
class SegmentTotals:
    """Exact ``amount`` totals for each ``segment`` of ``spans``, by gateway ``address`` and by reward ``time``."""

    spans: Spans
    by_gateway: DataFrame
    by_time: DataFrame


class SharedScan:
    """Thread-safe cache of segment totals, so reports with the same windows and rewards share one scan."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._totals: SegmentTotals | None = None

    def totals(self, windows: DataFrame, rewards: DataFrame) -> SegmentTotals:
        """Return the cached totals, computing and checkpointing them on the first call."""
        with self._lock:
            if self._totals is None:
                self._totals = _aggregate_segment_totals(Spans(windows), rewards)
            return self._totals


def segment_totals(
    windows: DataFrame, rewards: DataFrame, shared: SharedScan | None = None
) -> SegmentTotals:
    """Return the totals from ``shared``, or build them lazily so a report computes only the ones it uses."""
    if shared is not None:
        return shared.totals(windows, rewards)
    spans = Spans(windows)
    segmented_rewards = spans.label(rewards)
    by_time = segmented_rewards.groupBy("segment", "time").agg(
        exact_sum("amount").alias("amount")
    )
    return SegmentTotals(
        spans, sum_rewards_by_gateway(segmented_rewards, "segment"), by_time
    )


def _aggregate_segment_totals(spans: Spans, rewards: DataFrame) -> SegmentTotals:
    """Compute the totals by gateway and by time in a single aggregation.

    Each reward is emitted twice: keyed by its gateway, and keyed by its time with the segment negated. The time
    reuses the gateway column because separate key columns would increase the memory used by every gateway's entry.
    """
    duplicated = spans.label(rewards).selectExpr("*", "explode(array(1, -1)) AS sign")
    keyed = duplicated.selectExpr(
        "sign * segment AS segment",
        "if(sign > 0, gateway, coalesce(string(time), '')) AS gateway",
        "amount",
    )
    totals = checkpoint(sum_rewards_by_gateway(keyed, "segment"))
    by_time = totals.filter("segment < 0").selectExpr(
        "-segment AS segment", "try_cast(address AS bigint) AS time", "amount"
    )
    return SegmentTotals(spans, totals.filter("segment > 0"), by_time)
