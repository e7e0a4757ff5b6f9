"""Jobs that generate and send failure alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tvmeasure.operators import alerts
from tvmeasure.sources.scratch import stage
from tvmeasure.sources.storage import Output
from tvmeasure.sources.tables import Source, Tables
from tvmeasure.sources.webhook import DRY_RUN_WEBHOOK, Webhook, send_pending_requests


def _get_delivery_log_output(
    spark: SparkSession, output: str | None, webhook: Webhook
) -> Output:
    if output is None and webhook.name != DRY_RUN_WEBHOOK.name:
        raise ValueError(
            "a webhook needs an output for its log, or each run would post everything"
        )
    return Output(spark, output)


def _posted_alert_columns() -> list[Column]:
    body = F.from_json("body", "map<string, string>")
    text_columns = [body[name].alias(name) for name in ("process_name", "message")]
    return [body["date"].alias("alert_date"), *text_columns, F.col("status_code")]


def failure_alerts(
    spark: SparkSession,
    source: Source,
    *,
    monitor: str = alerts.PROCESS_NAME,
    message_form: str = "long",
    output: str | None = None,
) -> DataFrame:
    """Return each scheduled run's status, with an alert containing the error and logs if it failed.

    A run fails at its first step with an error code. Failed runs are written to
    ``failure_alerts``.
    """
    run_events = Tables.open(spark, source)["run_event"]
    statuses = stage(alerts.get_run_statuses(run_events, monitor, message_form))
    Output(spark, output).table("failure_alerts").write(
        statuses.filter(F.isnotnull("payload"))
    )
    return statuses


def task_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Report failure frequency, errors and recovery status for each scheduled task.

    ``last_failure`` and ``last_success`` are the start times of those runs.
    """
    return alerts.compute_task_reliability(Tables.open(spark, source)["run_event"])


def alert_delivery(
    spark: SparkSession,
    source: Source,
    *,
    webhook: Webhook = DRY_RUN_WEBHOOK,
    monitor: str = alerts.PROCESS_NAME,
    message_form: str = "long",
    output: str | None = None,
) -> DataFrame:
    """Post each failed run's alert to a webhook and return the alert and response status.

    Without a ``webhook`` this is a dry run that sends nothing. With one, ``output`` is required:
    deliveries are logged there in ``alert_deliveries``, and reruns skip those that got a response.
    """
    log_path = _get_delivery_log_output(spark, output, webhook).path("alert_deliveries")
    statuses = alerts.get_run_statuses(
        Tables.open(spark, source)["run_event"], monitor, message_form
    )
    deliveries = send_pending_requests(
        alerts.build_failure_requests(statuses), ["run_id"], webhook, log_path
    )
    content_type = F.from_json("headers", "map<string, string>")["Content-type"]
    return deliveries.select(
        "run_id", content_type.alias("content_type"), *_posted_alert_columns()
    )


def incident_alert_delivery(
    spark: SparkSession,
    source: Source,
    *,
    webhook: Webhook = DRY_RUN_WEBHOOK,
    monitor: str = "Report Watch",
    message_form: str = "short",
    output: str | None = None,
) -> DataFrame:
    """Post one alert per incident (a task's consecutive failures) and report when it recovered.

    Deliveries are logged in ``incident_deliveries``. Dry runs and reruns behave as in
    :func:`alert_delivery`.
    """
    log_path = _get_delivery_log_output(spark, output, webhook).path(
        "incident_deliveries"
    )
    run_events = Tables.open(spark, source)["run_event"]
    incidents = stage(alerts.find_incidents(run_events))
    first_failures = alerts.get_run_statuses(run_events, monitor, message_form).join(
        incidents, "run_id", "left_semi"
    )
    deliveries = send_pending_requests(
        alerts.build_failure_requests(first_failures), ["run_id"], webhook, log_path
    )
    return incidents.join(deliveries, "run_id").select(
        *incidents.columns, *_posted_alert_columns()
    )


def custom_alert_delivery(
    spark: SparkSession,
    source: Source,
    *,
    webhook: Webhook = DRY_RUN_WEBHOOK,
    output: str | None = None,
) -> DataFrame:
    """Validate the JSON headers and bodies of steps' custom requests and post the valid ones.

    Invalid requests are written to ``custom_alert_quarantine`` and deliveries are logged in
    ``custom_alert_deliveries``. Dry runs and reruns behave as in :func:`alert_delivery`. A valid
    request with no response has the outcome ``unanswered``.
    """
    out = _get_delivery_log_output(spark, output, webhook)
    keys = ["run_id", "step"]
    requests = stage(
        alerts.build_custom_requests(Tables.open(spark, source)["run_event"])
    )
    is_valid = F.col("outcome") == "sent"
    out.table("custom_alert_quarantine").write(
        requests.filter(~is_valid).drop("header_count")
    )
    deliveries = send_pending_requests(
        requests.filter(is_valid), keys, webhook, out.path("custom_alert_deliveries")
    )
    return (
        requests.drop("headers", "body")
        .join(deliveries, keys, "left")
        .withColumn("outcome", F.nvl2("failure", F.lit("unanswered"), "outcome"))
        .select(
            *keys,
            "outcome",
            "status_code",
            "header_count",
            F.col("body").alias("sent_body"),
        )
    )
