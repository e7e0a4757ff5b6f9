"""Audience targeting jobs. Outputs contain audience ids, never device ids or raw ad ids."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvmeasure.models import segments, targeting
from tvmeasure.models.logistic import LogisticModel, quality
from tvmeasure.models.recommendations import recommend
from tvmeasure.models.supply import forecast_supply
from tvmeasure.operators import audiences
from tvmeasure.operators.deals import DealBook
from tvmeasure.operators.feeds import deduplicate_impressions, filter_by_load_period
from tvmeasure.operators.lift import LiftStudy
from tvmeasure.operators.reach import CAMPAIGN_VIEWER_KEY, filter_identified_impressions
from tvmeasure.operators.sessions import AppUsage
from tvmeasure.operators.universe import get_window_universe
from tvmeasure.scope import AS_OF, DEFAULT_SCOPE, Period, Scope
from tvmeasure.sources.scratch import stage
from tvmeasure.sources.storage import Output, Table
from tvmeasure.sources.tables import Source, Tables

HOLDOUT_SHARE = 0.1
HOLDOUT_SALT = "holdout"

# CSV options that preserve whitespace, line breaks and microsecond precision.
EXPORT_FORMAT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def audience_segment_export(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Export each app's new, returning and lapsed users, and return the exported rows.

    Writes CSV files partitioned by segment to ``audience_segments``, and row counts per product
    and segment to ``audience_segment_manifest``.
    """
    tables = Tables.open(spark, source)
    out = Output(spark, output)
    columns = ("product_name", "audience_id", "use_time", "partition_ts")
    sessions = AppUsage(tables).in_scope(scope, *columns, period=Period(end=scope.end))
    members = audiences.assign_lifecycle_segments(
        sessions, get_window_universe(tables, scope), scope.window
    )
    export_table = Table(spark, out.path("audience_segments"), "csv", **EXPORT_FORMAT)
    export_table.write(members, partition_by=["segment"])
    # The export contains no nulls, but the CSV reader parses empty strings as null.
    exported = export_table.read().fillna("")
    manifest = exported.groupBy("product_name", "segment").agg(
        F.count("*").alias("audience")
    )
    out.table("audience_segment_manifest").write(
        manifest, notes={"export": export_table.folders()}
    )
    return exported


def exposed_audience_export(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Export the measurable TVs that each deal reached, for retargeting and external measurement.

    Writes ``exposed_audience``, with counts per deal in ``exposed_audience_manifest``.
    """
    out = Output(spark, output)
    study = LiftStudy(DealBook(Tables.open(spark, source), scope))
    exposed = out.publish("exposed_audience", study.exposed_audience())
    manifest = exposed.groupBy("deal_id").agg(
        F.count("*").alias("reach"), F.sum("impressions").alias("impressions")
    )
    out.table("exposed_audience_manifest").write(manifest)
    return exposed


def holdout_sample(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    share: float = HOLDOUT_SHARE,
    salt: str = HOLDOUT_SALT,
    output: str | None = None,
) -> DataFrame:
    """Sample a random ``share`` of the universe as a control group that must not be targeted.

    Arm assignment is deterministic given the id and ``salt``. Held-out ids are written to
    ``holdout``.
    """
    universe = get_window_universe(Tables.open(spark, source), scope)
    arms = stage(audiences.assign_arms(universe, share, salt))
    Output(spark, output).table("holdout").write(
        arms.filter(F.col("arm") == "holdout").drop("arm")
    )
    return arms


def holdout_leakage(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    share: float = HOLDOUT_SHARE,
    salt: str = HOLDOUT_SALT,
) -> DataFrame:
    """Find the campaigns that served ads to the control group of :func:`holdout_sample`.

    Counts impressions in the window, from any country, on TVs in the universe. The holdout share
    is 0 for a campaign that excludes the holdout and about ``share`` for one that ignores it.
    """
    tables = Tables.open(spark, source)
    impressions = filter_identified_impressions(
        deduplicate_impressions(
            filter_by_load_period(tables["ad_delivery"], scope.window),
            *CAMPAIGN_VIEWER_KEY,
        )
    )
    arms = audiences.assign_arms(get_window_universe(tables, scope), share, salt)
    return audiences.compute_holdout_leakage(impressions, arms)


def conversion_propensity(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    as_of: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Predict which measurable TVs will use the app between ``as_of`` and the window's end.

    Scoring uses the model reloaded from ``propensity_model``. Evaluation metrics against actual
    outcomes are written to ``propensity_quality``.
    """
    out = Output(spark, output)
    examples = targeting.build_propensity_examples(
        Tables.open(spark, source), scope, as_of
    )
    targeting.fit_propensity(examples).save(out.table("propensity_model"))
    score = LogisticModel.load(out.table("propensity_model")).probability(
        F.col("features")
    )
    scored = examples.filter("in_universe").select(
        "audience_id", score.alias("score"), "converted"
    )
    out.table("propensity_quality").write(quality(scored, "score", "converted"))
    return scored


def lookalike_audience(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    as_of: datetime = AS_OF,
    share: float = 0.1,
    output: str | None = None,
) -> DataFrame:
    """Write the ``share`` of non-users most similar to app users to ``lookalike_audience``."""
    candidates = targeting.compute_lookalike_scores(
        Tables.open(spark, source), scope, as_of
    )
    sort_order = (F.desc("score"), F.asc("audience_id"))
    top_candidates = audiences.take_top_fraction(
        candidates, Fraction(str(share)), *sort_order
    )
    return Output(spark, output).publish("lookalike_audience", top_candidates)


def uplift_scores(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Estimate each TV's conversion uplift from ads, to target persuadable viewers.

    Writes ``uplift_scores``, with an evaluation on TVs held out from training in ``uplift_check``.
    """
    out = Output(spark, output)
    scores = out.publish(
        "uplift_scores", targeting.estimate_uplift(Tables.open(spark, source), scope)
    )
    out.table("uplift_check").write(targeting.uplift_check(scores))
    return scores


def viewer_segments(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Cluster TVs into six audience segments by their share of watch time per app genre.

    Each segment's size and mean profile are written to ``viewer_segment_profiles``.
    """
    tables = Tables.open(spark, source)
    profiles = segments.build_genre_profiles(
        AppUsage(tables).sessions(), tables["app_catalog"]
    )
    members = segments.assign_segments(profiles)
    segment_profiles = segments.describe_segments(members)
    Output(spark, output).table("viewer_segment_profiles").write(segment_profiles)
    return members.select("audience_id", "segment", "top_genre", "total_minutes")


def app_recommendations(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF, picks: int = 5
) -> DataFrame:
    """Recommend the apps that each TV is most likely to adopt next, to target promotions."""
    app_usage = AppUsage(Tables.open(spark, source))
    users = app_usage.sessions(
        "product_name", "audience_id", period=Period.before(as_of)
    )
    return recommend(users, picks)


def audience_supply_forecast(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast hourly active TVs per country for the two weeks from ``as_of``.

    The forecast uses only launches loaded before ``as_of``. The result also includes actuals,
    where loaded, and a seasonal naive baseline that repeats the last observed week.
    """
    return forecast_supply(Tables.open(spark, source)["app_open"], as_of)
