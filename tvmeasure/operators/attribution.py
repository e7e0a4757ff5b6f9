"""Attribute conversions to the ad touches that preceded them.

Joining each conversion to its touches would be quadratic for an id that many TVs share.
Instead, each touch becomes two markers on the id's timeline that open and close its attribution
window. Running totals over the markers give each conversion's touches and each touch's credit.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.times import (
    MICROSECOND,
    SECOND,
    elapsed_units,
    time_bucket,
    time_bucket_start,
)
from tvmeasure.operators.feeds import union_all
from tvmeasure.operators.skew import HotKeys, skew_join
from tvmeasure.operators.timeline import (
    RunningAggregator,
    transform_timelines,
    max_aggregate,
    total,
)

ATTRIBUTION_WINDOW = timedelta(hours=168)
HALF_LIFE = timedelta(hours=48)

# A marker's kind also breaks ties between equal timestamps, which makes both ends of the
# attribution window inclusive. Negating it gives the change in the number of open touches.
_OPENS, _CONVERTS, _CLOSES = -1, 0, 1
_MARKER_SORT_COLUMNS = ("at", "kind", "event_id")


def _events(
    touches: DataFrame, conversions: DataFrame, horizon: timedelta
) -> tuple[DataFrame, HotKeys]:
    """Return the union of conversions and candidate touches, and the hot ``audience_id`` keys.

    Conversion rows have their timestamp in ``event_ts`` and a null ``event_id``.
    """
    conversions = conversions.withColumnRenamed("use_time", "event_ts")
    bound_exprs = (F.min("event_ts") - horizon).alias("earliest"), F.max(
        "event_ts"
    ).alias("latest")
    # Collect the global bounds as literals so the filter is pushed down to the touches scan.
    global_bounds = conversions.agg(
        *[bound.cast("string") for bound in bound_exprs]
    ).first()
    bound_literals = (F.lit(bound).cast("timestamp_ntz") for bound in global_bounds)
    touches = touches.filter(F.col("event_ts").between(*bound_literals))
    hot_keys = HotKeys.find(union_all([touches, conversions]), "audience_id")
    bounds_per_id = conversions.groupBy("audience_id").agg(*bound_exprs)
    in_bounds = F.col("event_ts").between(F.col("earliest"), F.col("latest"))
    candidate_touches = (
        skew_join(touches, bounds_per_id, hot_keys)
        .filter(in_bounds)
        .select(*touches.columns)
    )
    return union_all([candidate_touches, conversions]), hot_keys


def _explode_markers(events: DataFrame, horizon: timedelta) -> DataFrame:
    def build_marker(kind: int, timestamp: Column) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(kind).alias("kind"))

    event_ts = F.col("event_ts")
    touch_markers = F.array(
        build_marker(_OPENS, event_ts), build_marker(_CLOSES, event_ts + horizon)
    )
    markers = F.when(
        F.isnull("event_id"), F.array(build_marker(_CONVERTS, event_ts))
    ).otherwise(touch_markers)
    return events.distinct().select("*", F.inline(markers))


def last_touch(
    touches: DataFrame, conversions: DataFrame, horizon: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return each conversion with its number of ``touches`` and the columns of its last touch.

    ``touches`` has ``audience_id``, ``event_ts``, ``event_id`` and any columns to report, and
    may contain duplicates. ``conversions`` has ``audience_id`` and ``use_time``.
    """
    touch_columns = [
        "event_id",
        *touches.drop("audience_id", "event_ts", "event_id").columns,
    ]
    kind = F.col("kind")
    aggregates = {
        "touches": total(-kind),
        "latest": max_aggregate(
            F.when(kind == _OPENS, F.struct("event_ts", *touch_columns))
        ),
    }

    def attribute_conversions(
        events: DataFrame, running: RunningAggregator
    ) -> DataFrame:
        markers = running(
            _explode_markers(events, horizon),
            ["audience_id"],
            _MARKER_SORT_COLUMNS,
            **aggregates,
        )
        return markers.filter(kind == _CONVERTS)

    latest_touch = F.when(F.col("touches") > 0, F.col("latest"))
    return transform_timelines(
        *_events(touches, conversions, horizon), attribute_conversions
    ).select(
        "audience_id",
        F.col("at").alias("use_time"),
        "touches",
        *[latest_touch[name].alias(name) for name in touch_columns],
        elapsed_units(latest_touch["event_ts"], "at", SECOND).alias("lag_seconds"),
    )


def _compute_credit_components(
    markers: DataFrame, running: RunningAggregator
) -> DataFrame:
    """Compute each touch marker's contribution to its campaign's credit per attribution model.

    A touch's credit is the increase in a running total between its two markers, so the total
    is subtracted at the opening marker and added at the closing marker.
    """
    partition_keys = ["audience_id", "block"]
    kind = F.col("kind")
    weight = F.col("weight")
    markers = running(
        markers,
        partition_keys,
        _MARKER_SORT_COLUMNS,
        open=total(-kind),
        open_weight=total(-kind * weight),
    )
    is_attributed = (kind == _CONVERTS) & (F.col("open") > 0)
    markers = running(
        markers,
        partition_keys,
        _MARKER_SORT_COLUMNS,
        conversions=total(is_attributed.cast("int")),
        per_touch=total(F.when(is_attributed, 1 / F.col("open"))),
        per_weight=total(F.when(is_attributed, 1 / F.col("open_weight"))),
    ).filter(kind != _CONVERTS)

    # Touches close in the order they opened, so a touch is the first touch for every conversion
    # between the previous closing marker and its own.
    is_close = kind == _CLOSES
    running_conversions = F.col("conversions")
    markers = running(
        markers,
        partition_keys,
        _MARKER_SORT_COLUMNS,
        at_last_close=max_aggregate(F.when(is_close, running_conversions)),
    )
    first_touch_credit = F.when(
        is_close, running_conversions - F.coalesce("at_last_close", F.lit(0))
    )

    # A campaign assists from when its first touch opens until none of its touches is open.
    markers = running(
        markers,
        [*partition_keys, "campaign_id"],
        _MARKER_SORT_COLUMNS,
        own_open=total(-kind),
    )
    is_assist_boundary = F.col("own_open") == is_close.cast("int")

    return markers.select(
        "campaign_id",
        F.when(is_assist_boundary, kind * running_conversions).alias(
            "assisted_conversions"
        ),
        first_touch_credit.alias("first_touch_credit"),
        (kind * F.col("per_touch")).alias("linear_credit"),
        (kind * weight * F.col("per_weight")).alias("decay_credit"),
    )


def compute_multi_touch_credit(
    touches: DataFrame,
    conversions: DataFrame,
    horizon: timedelta = ATTRIBUTION_WINDOW,
    half_life: timedelta = HALF_LIFE,
) -> DataFrame:
    """Compute assisted conversions and first-touch, linear and time-decay credit per campaign.

    Timelines are split into blocks of length ``horizon``, with each touch in its own block and the
    next, so that decay weights measured from the block's start stay within a small range.
    """
    event_block = time_bucket("event_ts", horizon)
    blocks = F.when(F.isnull("event_id"), F.array(event_block)).otherwise(
        F.array(event_block, event_block + 1)
    )
    block_offset = elapsed_units(
        time_bucket_start("block", horizon), "event_ts", MICROSECOND
    )
    weight = F.pow(2.0, block_offset / (half_life // MICROSECOND))

    def compute_components(events: DataFrame, running: RunningAggregator) -> DataFrame:
        markers = _explode_markers(events, horizon).withColumn(
            "block", F.explode(blocks)
        )
        return _compute_credit_components(
            markers.withColumn("weight", weight).drop("event_ts"), running
        )

    components = transform_timelines(
        *_events(touches, conversions, horizon), compute_components
    )
    return (
        components.groupBy("campaign_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in components.drop("campaign_id").columns
            ]
        )
        .filter(F.col("assisted_conversions") > 0)
    )


def _steps(journeys: DataFrame, running: RunningAggregator) -> DataFrame:
    sort_columns = ("event_ts", "event_id")
    previous_touch = max_aggregate(F.struct(*sort_columns, "seller_id"))
    return (
        running(
            journeys.distinct(), ["audience_id"], sort_columns, previous=previous_touch
        )
        .withColumn("origin", F.col("previous.seller_id"))
        .groupBy("audience_id", "converted", "origin", "seller_id")
        .agg(F.count("*").alias("steps"))
    )


def count_journey_transitions(touches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count seller-to-seller transitions in each id's ad journey up to its conversion.

    ``outcomes`` has one row per ``audience_id`` with ``converted_at``, null if it never converted.
    The result has, per id, the ``steps`` from ``origin`` (null at the start) to ``seller_id``
    and whether the journey ``converted``.
    """
    hot_keys = HotKeys.find(touches, "audience_id")
    journeys = (
        skew_join(touches, outcomes, hot_keys)
        .withColumn("converted", F.isnotnull("converted_at"))
        .filter(~F.col("converted") | (F.col("event_ts") <= F.col("converted_at")))
        .drop("converted_at")
    )
    return transform_timelines(journeys, hot_keys, _steps)
