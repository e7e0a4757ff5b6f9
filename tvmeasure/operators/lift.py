"""Conversion lift: the relative increase in use of the advertised app among a deal's exposed TVs.

A deal's unexposed TVs make up nearly the whole universe, so they are never materialized. The
universe is counted once per qualifier and the exposed TVs once per deal; unexposed counts are
derived by subtraction.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.delivery import is_retained, viewer_audience_id
from tvmeasure.functions.measures import relative_lift, sum_where
from tvmeasure.functions.times import HOUR, SECOND, elapsed_units
from tvmeasure.operators.deals import PLACEMENT_IDS, DealBook, join_on_campaign
from tvmeasure.operators.feeds import union_all
from tvmeasure.operators.reach import CAMPAIGN_VIEWER_KEY, filter_identified_impressions
from tvmeasure.operators.sessions import AppUsage
from tvmeasure.operators.skew import HotKeys, fan_out_join, lookup_join, skew_join
from tvmeasure.operators.universe import (
    get_last_seen,
    expand_by_qualifier,
    get_universe_starts,
)
from tvmeasure.session import get_shuffle_partitions
from tvmeasure.sources.scratch import stage

COUNT_COLUMNS = ("universe", "converters", "impressions", "reach", "exposed_converters")

# Maps each band label to its inclusive upper bound; higher frequencies fall in the top band.
FREQUENCY_BANDS = {"1": 1, "2": 2, "3-5": 5, "6-10": 10}
TOP_FREQUENCY_BAND = "11+"

# Prior session counts at which a new matching stratum begins.
ACTIVITY_THRESHOLDS = (1, 3, 10)

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def _aggregate_sellers_and_viewers(book: DealBook, detail: Sequence[str]) -> DataFrame:
    """Aggregate impressions by (campaign, seller) and (campaign, viewer, detail) in one scan."""
    seller_key = ["campaign_id", "seller_id"]
    viewer_key = [*CAMPAIGN_VIEWER_KEY, *detail]
    return (
        book.served_in_window()
        .withColumn("audience_id", F.when(is_retained(), viewer_audience_id()))
        .select("event_id", "event_ts", "seller_id", *viewer_key)
        .distinct()
        .groupingSets([seller_key, viewer_key], "seller_id", *viewer_key)
        .agg(
            F.count("*").alias("impressions"),
            F.min("event_ts").alias("first_exposure"),
            F.max("event_ts").alias("last_exposure"),
        )
    )


class LiftStudy:
    """Universe, exposure and conversion data for the deals in a :class:`DealBook`.

    ``qualifiers`` and ``last_seen`` accept precomputed outputs of
    :meth:`DealBook.qualifiers` and :func:`get_last_seen`; by default they are computed here.
    ``detail`` lists additional delivery columns to group :meth:`viewings` by.
    """

    def __init__(
        self,
        book: DealBook,
        qualifiers: DataFrame | None = None,
        last_seen: DataFrame | None = None,
        detail: Sequence[str] = (),
    ) -> None:
        self.book = book
        self.scope = book.scope
        self._served = stage(_aggregate_sellers_and_viewers(book, detail))
        if qualifiers is None:
            sellers = self._served.filter(F.isnotnull("seller_id"))
            qualifiers = stage(book.qualifiers(sellers).drop("seller_list"))
        self.qualifiers = qualifiers.select("deal_id", "qualifier", "effective_start")
        if last_seen is None:
            earliest_start = min(
                get_universe_starts(qualifiers, self.scope).values(), default=None
            )
            last_seen = get_last_seen(book.tables, self.scope, earliest_start)
        self._seen = last_seen.filter(F.isnotnull("audience_id"))

    @cached_property
    def app_use(self) -> AppUsage:
        """App sessions used to derive conversions and prior usage."""
        return AppUsage(self.book.tables)

    @cached_property
    def panel(self) -> DataFrame:
        """All audience ids in any universe, with ``last_seen`` and a ``converted`` flag."""
        converters = self.app_use.conversions(self.scope).withColumn(
            "converted", F.lit(True)
        )
        return stage(
            self._seen.join(converters, "audience_id", "left").fillna(
                False, "converted"
            )
        )

    def prior_use(self) -> DataFrame:
        """Return the panel with an ``earlier_sessions`` count and ``prior_user`` flag per id."""
        prior_usage = (
            self.app_use.in_scope(self.scope, period=self.scope.lead_up)
            .groupBy("audience_id")
            .agg(
                F.count("*").alias("earlier_sessions"),
                F.bool_or(F.col("product_name") == self.scope.app).alias("prior_user"),
            )
        )
        joined = self.panel.join(prior_usage, "audience_id", "left")
        return stage(joined.fillna({"earlier_sessions": 0, "prior_user": False}))

    def viewings(self, panel: DataFrame) -> DataFrame:
        """Return impression counts per deal, campaign, detail and viewer in the deal's universe."""
        per_viewer = filter_identified_impressions(self._served).drop("seller_id")
        panel_viewers = skew_join(
            per_viewer, panel, HotKeys.find(per_viewer, "audience_id")
        )
        deals = self.book.campaigns.join(self.qualifiers, "deal_id")
        in_universe = F.col("last_seen") >= F.col("effective_start")
        return join_on_campaign(panel_viewers, deals, per_viewer).filter(in_universe)

    def exposed_audience(self) -> DataFrame:
        """Aggregate impressions, campaigns and first and last exposure per deal and exposed id."""
        return (
            self.viewings(self._seen)
            .groupBy("deal_id", "audience_id")
            .agg(
                F.sum("impressions").alias("impressions"),
                F.count("*").alias("campaigns"),
                F.min("first_exposure").alias("first_exposure"),
                F.max("last_exposure").alias("last_exposure"),
            )
        )

    def exposure(self, panel: DataFrame) -> DataFrame:
        """Return ``impressions``, ``qualifier`` and the panel columns per deal and exposed id."""
        return (
            self.viewings(panel)
            .groupBy("deal_id", "qualifier", *panel.columns)
            .agg(F.sum("impressions").alias("impressions"))
        )

    def population(self, panel: DataFrame, *dimensions: str) -> DataFrame:
        """Count the ``universe`` and ``converters``, grouped by qualifier and ``dimensions``."""
        return (
            expand_by_qualifier(panel, self.scope.universe_starts)
            .groupBy("qualifier", *dimensions)
            .agg(
                F.count("*").alias("universe"),
                F.count_if("converted").alias("converters"),
            )
        )

    def counts(self, exposure: DataFrame | None = None) -> DataFrame:
        """Compute :data:`COUNT_COLUMNS` for each deal from its :meth:`exposure`."""
        exposure = self.exposure(self.panel) if exposure is None else exposure
        # There are two qualifiers, so the broadcast side has at most two rows.
        totals = F.broadcast(self.population(self.panel))
        return (
            self.qualifiers.join(totals, "qualifier", "left")
            .join(compute_exposed_totals(exposure), "deal_id", "left")
            .select("deal_id", *COUNT_COLUMNS)
            .fillna(0)
        )

    def cell_counts(self, panel: DataFrame, dimensions: Sequence[str]) -> DataFrame:
        """Compute :data:`COUNT_COLUMNS` per deal and ``dimensions`` combination in its universe."""
        cells = stage(self.population(panel, *dimensions))
        deals = self.qualifiers.repartition(
            get_shuffle_partitions(panel.sparkSession), "deal_id"
        )
        universes = lookup_join(deals, cells, "qualifier", how="left")
        return (
            union_all(
                [universes, compute_exposed_totals(self.exposure(panel), *dimensions)]
            )
            .groupBy("deal_id", *dimensions)
            .agg(
                *[
                    F.coalesce(F.sum(name), F.lit(0)).alias(name)
                    for name in COUNT_COLUMNS
                ]
            )
        )


def compute_exposed_totals(exposure: DataFrame, *group_by: str | Column) -> DataFrame:
    """Compute ``impressions``, ``reach`` and ``exposed_converters`` per deal and ``group_by``."""
    return exposure.groupBy("deal_id", *group_by).agg(
        F.sum("impressions").alias("impressions"),
        F.count("*").alias("reach"),
        F.count_if("converted").alias("exposed_converters"),
    )


def unexposed_count() -> Column:
    """Return the number of ids in the universe that were not exposed to the deal."""
    return F.col("universe") - F.col("reach")


def unexposed_converters() -> Column:
    """Return the number of converters that were not exposed to the deal."""
    return F.col("converters") - F.col("exposed_converters")


def compute_lift_metrics(counts: DataFrame) -> DataFrame:
    """Compute frequency, conversion rates and lift from a DataFrame with :data:`COUNT_COLUMNS`.

    Other columns pass through as keys. Division by zero returns null instead of failing.
    """
    exposed_rate = F.try_divide("exposed_converters", "reach")
    control_rate = F.try_divide(unexposed_converters(), unexposed_count())
    return counts.select(
        *[name for name in counts.columns if name not in COUNT_COLUMNS],
        "impressions",
        "reach",
        F.try_divide("impressions", "reach").alias("frequency"),
        "exposed_converters",
        exposed_rate.alias("exposed_conversion_rate"),
        unexposed_count().alias("unexposed_audience"),
        unexposed_converters().alias("unexposed_converters"),
        control_rate.alias("unexposed_conversion_rate"),
        relative_lift(exposed_rate, control_rate).alias("lift"),
    )


def compute_lift_significance(counts: DataFrame) -> DataFrame:
    """Compute each deal's lift and 95% CI, using the standard error of the log rate ratio."""
    variance = (
        F.try_divide(F.lit(1), "exposed_converters")
        - F.try_divide(F.lit(1), "reach")
        + F.try_divide(F.lit(1), "unexposed_converters")
        - F.try_divide(F.lit(1), "unexposed_audience")
    )
    ratio = F.col("lift") + 1
    margin = Z_95 * F.sqrt(variance)
    significance = (
        F.when(F.isnull("lift_low"), "too_few")
        .when(F.col("lift_low") > 0, "positive")
        .when(F.col("lift_high") < 0, "negative")
        .otherwise("unclear")
    )
    return (
        compute_lift_metrics(counts)
        .select(
            "deal_id",
            "lift",
            (ratio * F.exp(-margin) - 1).alias("lift_low"),
            (ratio * F.exp(margin) - 1).alias("lift_high"),
        )
        .withColumn("verdict", significance)
    )


def _compare_with_control(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each exposed group's lift against the deal's unexposed control group."""
    control = compute_lift_metrics(counts).select(
        "deal_id", "unexposed_conversion_rate"
    )
    return (
        groups.join(control, "deal_id")
        .withColumn(
            "exposed_conversion_rate", F.col("exposed_converters") / F.col("reach")
        )
        .withColumn(
            "lift",
            relative_lift("exposed_conversion_rate", "unexposed_conversion_rate"),
        )
        .drop("unexposed_conversion_rate")
    )


def compute_lift_by_placement(book: DealBook) -> DataFrame:
    """Compute lift for each campaign, flight and creative of every deal."""
    study = LiftStudy(book, detail=("flight_id", "creative_id"))
    viewings = stage(
        study.viewings(study.panel).select(
            "deal_id", "audience_id", "converted", "impressions", *PLACEMENT_IDS
        )
    )

    def sum_by_viewer(df: DataFrame, *group_by: str) -> DataFrame:
        grouped = df.groupBy("deal_id", "audience_id", "converted", *group_by)
        return grouped.agg(F.sum("impressions").alias("impressions"))

    levels = [F.col(name).alias(name.removesuffix("_id")) for name in PLACEMENT_IDS]
    keys = ("report_level", "object_id")
    unpivoted = viewings.unpivot(viewings.drop(*PLACEMENT_IDS).columns, levels, *keys)
    groups = compute_exposed_totals(
        sum_by_viewer(unpivoted.filter(F.isnotnull("object_id")), *keys), *keys
    )
    return _compare_with_control(groups, study.counts(sum_by_viewer(viewings)))


def compute_lift_by_frequency(study: LiftStudy) -> DataFrame:
    """Compute lift per deal and exposure frequency band."""
    exposure = stage(
        study.exposure(study.panel).select("deal_id", "impressions", "converted")
    )
    bands = [
        F.when(F.col("impressions") <= upper, band)
        for band, upper in FREQUENCY_BANDS.items()
    ]
    band = F.coalesce(*bands, F.lit(TOP_FREQUENCY_BAND)).alias("frequency_band")
    groups = compute_exposed_totals(exposure, band).drop("impressions")
    return _compare_with_control(groups, study.counts(exposure))


def compute_lift_by_app(study: LiftStudy) -> DataFrame:
    """Compute each deal's lift for every product used by at least one of its exposed TVs."""
    users = stage(study.app_use.in_scope(study.scope, "product_name", "audience_id"))
    exposure = stage(study.exposure(study.panel).drop("last_seen"))
    user_counts = study.population(
        study.panel.join(users, "audience_id"), "product_name"
    ).select("qualifier", "product_name", F.col("universe").alias("converters"))
    exposed = exposure.select("deal_id", "qualifier", "audience_id")
    # An id shared by many TVs matches most deals and most products, so the join fans out.
    counts = (
        fan_out_join([exposed, users], ["audience_id"])
        .groupBy("deal_id", "qualifier", "product_name")
        .agg(F.count("*").alias("exposed_converters"))
        .join(user_counts, ["qualifier", "product_name"])
        .join(
            study.counts(exposure).drop("converters", "exposed_converters"), "deal_id"
        )
    )
    return compute_lift_metrics(counts).select(
        "deal_id", "product_name", "exposed_converters", "unexposed_converters", "lift"
    )


def compute_conversion_timing(study: LiftStudy) -> DataFrame:
    """Count each deal's exposed converters by conversion time relative to first exposure."""
    usage_times = (
        study.app_use.conversions(study.scope, "use_time")
        .groupBy("audience_id")
        .agg(F.min("use_time").alias("first_use"), F.max("use_time").alias("last_use"))
    )
    used_before = F.col("first_use") < F.col("first_exposure")
    used_after = F.col("last_use") >= F.col("first_exposure")
    seconds_to_convert = F.when(
        ~used_before, elapsed_units("first_exposure", "first_use", SECOND)
    )
    return (
        study.exposed_audience()
        .join(usage_times, "audience_id")
        .groupBy("deal_id")
        .agg(
            F.count("*").alias("exposed_converters"),
            F.count_if(~used_after).alias("only_before"),
            F.count_if(used_before & used_after).alias("before_and_after"),
            F.count_if(~used_before).alias("only_after"),
            (F.avg(seconds_to_convert) / HOUR.total_seconds()).alias(
                "mean_hours_to_convert"
            ),
        )
    )


def compute_pre_post_lift(study: LiftStudy) -> DataFrame:
    """Compute each deal's difference-in-differences in app usage before and during the window."""
    is_prior_user = F.col("prior_user")
    reach = F.sum("reach")
    unexposed = F.sum("unexposed")
    exposed_change = F.col("exposed_during") - F.col("exposed_before")
    unexposed_change = F.col("unexposed_during") - F.col("unexposed_before")
    return (
        study.cell_counts(study.prior_use(), ["prior_user"])
        .withColumn("unexposed", unexposed_count())
        .groupBy("deal_id")
        .agg(
            F.try_divide(sum_where(is_prior_user, "reach"), reach).alias(
                "exposed_before"
            ),
            F.try_divide(F.sum("exposed_converters"), reach).alias("exposed_during"),
            F.try_divide(sum_where(is_prior_user, "unexposed"), unexposed).alias(
                "unexposed_before"
            ),
            F.try_divide(F.sum(unexposed_converters()), unexposed).alias(
                "unexposed_during"
            ),
        )
        .withColumn("net_change", exposed_change - unexposed_change)
    )


def compute_matched_control_lift(study: LiftStudy) -> DataFrame:
    """Compute each deal's lift against a control group matched on prior activity and app usage."""
    activity = sum(
        (F.col("earlier_sessions") >= bound).cast("int")
        for bound in ACTIVITY_THRESHOLDS
    )
    panel = study.prior_use().withColumn("activity", activity)
    is_matched = (F.col("reach") > 0) & (unexposed_count() > 0)
    return (
        study.cell_counts(panel, ["activity", "prior_user"])
        .withColumn(
            "expected",
            F.col("reach") * F.try_divide(unexposed_converters(), unexposed_count()),
        )
        .groupBy("deal_id")
        .agg(
            sum_where(is_matched, "reach").alias("matched_exposed"),
            sum_where(is_matched, "exposed_converters").alias("matched_converters"),
            sum_where(is_matched, "expected").alias("expected_converters"),
        )
        .withColumn("lift", relative_lift("matched_converters", "expected_converters"))
    )
