"""Per-user activity analyses: event order, recency, sessions, trends and change points."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
)

from backtrail.functions.time import DAY_MS, HOUR_MS, WEEK_MS, floor_divide
from backtrail.operators.lookback import Lookback, has_event_type
from backtrail.operators.ordering import (
    EVENT_ORDER,
    SlicedHistories,
    lead,
    last_non_null,
    place,
    running_sum,
    total,
)
from backtrail.operators.spans import SESSION_GAP_MS, merge_spans, to_spans
from backtrail.params import DEFAULT_PARAMS, TROUBLE_TYPES

DEFAULT_HORIZONS = {
    "cnt_hour": HOUR_MS,
    "cnt_day": DAY_MS,
    "cnt_week": WEEK_MS,
    "cnt_30_days": 30 * DAY_MS,
}


def rank_events_newest_first(events: DataFrame, *, sliced: bool = True) -> DataFrame:
    """Number each user's events in ``seq``, starting at 1 for the newest.

    If the events are already partitioned by user, pass ``sliced=False`` to avoid a shuffle.
    """
    if sliced:
        ranked = SlicedHistories.of(events).scan(newest_first=True, seq=place())
    else:
        user_window = Window.partitionBy("user_id").orderBy(*map(desc, EVENT_ORDER))
        ranked = events.withColumn("seq", place().inside(user_window))
    return ranked.select("user_id", "seq", "event_id", "event_type", "time_ms")


def trailing_counts(
    events: DataFrame,
    horizon_ms: int = DEFAULT_PARAMS.horizon_ms,
    trouble_types: Sequence[str] = TROUBLE_TYPES,
) -> DataFrame:
    """Count all events and trouble events in the trailing horizon, per user and event time.

    A sliding window frame would rescan the horizon for every row. Instead, each event contributes
    +1 on entry and -1 on expiry, so a running sum gives all the counts. Each millisecond has two
    ticks: events expire on the even tick and enter on the odd tick.
    """
    if horizon_ms < 1:
        raise ValueError(f"horizon_ms must be at least 1, got {horizon_ms}")
    entry_tick = 2 * col("time_ms") + 1
    ticks = events.select(
        "user_id",
        explode(array(entry_tick, entry_tick + (2 * horizon_ms - 1))).alias("tick"),
        has_event_type(trouble_types).alias("is_trouble"),
    )
    tick = col("tick")
    is_trouble = col("is_trouble")
    is_entry = tick % 2 != 0
    time_ms = shiftright(tick, 1)
    delta = when(is_entry, 1).otherwise(-1)
    totals = SlicedHistories.of(ticks, ["tick"]).scan(
        cnt=running_sum(delta),
        trouble_cnt=running_sum(when(is_trouble, delta).otherwise(0)),
        trouble_ms=last_non_null(when(is_entry & is_trouble, time_ms)),
        next_tick=lead(tick),
    )
    return totals.filter(is_entry & ~col("next_tick").eqNullSafe(tick)).select(
        "user_id",
        time_ms.alias("time_ms"),
        "cnt",
        "trouble_cnt",
        (time_ms - col("trouble_ms")).alias("since_trouble_ms"),
    )


def horizon_counts(
    lookback: Lookback, horizons_ms: Mapping[str, int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Return the minimum gap, each horizon's count and ``cnt_all`` per user and event type."""
    return (
        lookback.rows()
        .groupBy("user_id", "event_type", "cohort")
        .agg(
            F.min("gap_ms").alias("nearest_gap_ms"),
            *[
                count_if(col("gap_ms") < ms).alias(name)
                for name, ms in horizons_ms.items()
            ],
            count("*").alias("cnt_all"),
        )
    )


def sessionize(
    lookback: Lookback,
    session_gap_ms: int = SESSION_GAP_MS,
    trouble_types: Sequence[str] = TROUBLE_TYPES,
) -> DataFrame:
    """Group each user's lookback rows into sessions, numbered from 0 nearest the anchor."""
    spans = to_spans(
        lookback.rows(),
        session_gap_ms,
        cnt=lit(True),
        trouble_cnt=has_event_type(trouble_types),
    )
    newest_first = Window.partitionBy("user_id").orderBy(desc("start_ms"))
    return (
        merge_spans(spans, session_gap_ms)
        .withColumn("session_no", row_number().over(newest_first).cast("long") - 1)
        .join(lookback.anchors, "user_id")
        .select(
            "user_id",
            "session_no",
            "cohort",
            (col("anchor_ms") - col("end_ms")).alias("near_gap_ms"),
            (col("anchor_ms") - col("start_ms")).alias("far_gap_ms"),
            "cnt",
            "trouble_cnt",
        )
    )


def trend_against_baseline(
    lookback: Lookback, recent_days: int = 7, baseline_days: int = 21
) -> DataFrame:
    """Compare the last days before the anchor with the preceding baseline, per user and event type.

    ``ratio`` is the recent daily rate divided by the baseline rate. ``slope`` is the least-squares
    trend of the daily counts, positive when they rise towards the anchor. It is linear in the
    counts, so days without events do not need to be zero-filled.
    """
    if recent_days < 1 or baseline_days < 1:
        raise ValueError("recent_days and baseline_days must be at least 1")
    num_days = recent_days + baseline_days
    mean_day = (num_days - 1) / 2
    sum_squared_deviations = num_days * (num_days**2 - 1) / 12
    day = floor_divide(col("gap_ms"), DAY_MS)
    recent_cnt = count_if(day < recent_days)
    baseline_cnt = count_if(day >= recent_days)
    return (
        lookback.rows(num_days * DAY_MS)
        .groupBy("user_id", "event_type", "cohort")
        .agg(
            recent_cnt.alias("recent_cnt"),
            baseline_cnt.alias("baseline_cnt"),
            try_divide(recent_cnt * (baseline_days / recent_days), baseline_cnt).alias(
                "ratio"
            ),
            (F.sum(mean_day - day) / sum_squared_deviations).alias("slope"),
        )
    )


def detect_change_points(
    lookback: Lookback, trouble_types: Sequence[str] = TROUBLE_TYPES
) -> DataFrame:
    """Find the position before each user's anchor where the trouble rate changes most (CUSUM).

    Users with no trouble events, or only trouble events, have no change point. The cumulative sum
    rises on trouble events and falls on all others, so only transitions between the two are
    evaluated.
    """
    trouble = col("trouble")
    scanned = (
        lookback.histories()
        .transform(
            lambda df: df.withColumn(
                "trouble", has_event_type(trouble_types).cast("int")
            )
        )
        .scan(
            newest_first=True,
            split_pos=place(),
            near_trouble=running_sum(trouble),
            next_trouble=lead(trouble),
            all_rows=total(lit(1)),
            all_trouble=total(trouble),
        )
    )
    near_rows = col("split_pos")
    near_trouble = col("near_trouble")
    all_rows = col("all_rows")
    all_trouble = col("all_trouble")
    cusum = F.abs(
        _exact_product(all_rows, near_trouble) - _exact_product(near_rows, all_trouble)
    )
    candidate = struct((-cusum).alias("rank"), "split_pos", "near_trouble", "gap_ms")
    return (
        scanned.filter(trouble != col("next_trouble"))
        .groupBy("user_id", "cohort", "all_rows", "all_trouble")
        .agg(F.min(candidate).alias("best"))
        .select("*", "best.*")
        .select(
            "user_id",
            "cohort",
            "split_pos",
            col("gap_ms").alias("split_gap_ms"),
            (near_trouble / near_rows).alias("near_rate"),
            ((all_trouble - near_trouble) / (all_rows - near_rows)).alias("far_rate"),
        )
    )


def _exact_product(left: Column, right: Column) -> Column:
    """Multiply two row counts as decimals to avoid 64-bit overflow with billions of rows."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
