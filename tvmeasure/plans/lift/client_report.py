"""Pipeline stages for the scheduled client report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvmeasure.operators.alerts import build_failure_requests, get_run_statuses
from tvmeasure.operators.deal_reports import build_order_metadata
from tvmeasure.operators.deals import DealBook
from tvmeasure.operators.lift import LiftStudy, compute_lift_metrics
from tvmeasure.operators.universe import get_deal_universes
from tvmeasure.plans.run_log import JobRun, read_run_log
from tvmeasure.scope import Scope
from tvmeasure.sources.schemas import FEEDS
from tvmeasure.sources.storage import Output
from tvmeasure.sources.tables import Tables
from tvmeasure.sources.webhook import Webhook, send_pending_requests

TASK_NAME = "deal_report"

INPUT_TABLES = (
    *FEEDS,
    "identity_map",
    "app_catalog",
    "opportunity",
    "sales_order",
    "campaign_attr",
    "ad_object",
)


def run(
    tables: Tables, scope: Scope, output: Output, webhook: Webhook | None
) -> DataFrame:
    """Write the report's tables, logging the outcome and raising an alert on failure."""
    tables.validate(INPUT_TABLES)
    job_run = JobRun(output, TASK_NAME, f"{scope!r} of {tables.origin()}")
    try:
        summary = _write_tables(job_run, DealBook(tables, scope))
    except Exception as error:
        job_run.fail(error)
        _send_failure_alerts(output, webhook)
        raise
    job_run.succeed()
    return summary


def _write_tables(job_run: JobRun, deal_book: DealBook) -> DataFrame:
    metadata = job_run.stage(
        "campaign_metadata", lambda: build_order_metadata(deal_book)
    )
    qualifiers = job_run.stage("deal_qualifiers", deal_book.qualifiers)
    universe = job_run.stage(
        "universe",
        lambda: get_deal_universes(deal_book.tables, deal_book.scope, qualifiers),
    )
    # An id's latest effective_start is a lower bound on when it was last seen.
    last_seen = universe.groupBy("audience_id").agg(
        F.max("effective_start").alias("last_seen")
    )
    study = LiftStudy(deal_book, qualifiers, last_seen)
    lift = job_run.stage("lift_report", lambda: compute_lift_metrics(study.counts()))
    return job_run.stage(
        "deal_summary", lambda: _build_summary(deal_book, metadata, qualifiers, lift)
    )


def _build_summary(
    deal_book: DealBook, metadata: DataFrame, qualifiers: DataFrame, lift: DataFrame
) -> DataFrame:
    def count_rows_per_deal(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("deal_id").agg(F.count("*").alias(alias))

    return (
        qualifiers.join(lift, "deal_id")
        .join(count_rows_per_deal(deal_book.campaigns, "campaigns"), "deal_id", "left")
        .join(count_rows_per_deal(metadata, "metadata_rows"), "deal_id", "left")
        .fillna(0, ["campaigns", "metadata_rows"])
        .select(
            "deal_id",
            "qualifier",
            "campaigns",
            "metadata_rows",
            (F.col("reach") + F.col("unexposed_audience")).alias("universe"),
            (F.col("exposed_converters") + F.col("unexposed_converters")).alias(
                "converters"
            ),
            "reach",
            "lift",
        )
    )


def _send_failure_alerts(output: Output, webhook: Webhook | None) -> None:
    failed_runs = get_run_statuses(read_run_log(output)).filter(F.isnotnull("payload"))
    alerts = output.publish("run_alerts", failed_runs)
    if webhook is not None:
        send_pending_requests(
            build_failure_requests(alerts),
            ["run_id"],
            webhook,
            output.path("run_alert_deliveries"),
        )
