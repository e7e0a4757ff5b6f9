"""Derive run statuses and alert requests from the log of scheduled runs."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.json_text import is_json, is_object_of_strings
from tvmeasure.functions.measures import sum_where
from tvmeasure.functions.times import to_utc_date
from tvmeasure.operators.skew import HotKeys, skew_join
from tvmeasure.operators.timeline import (
    RunningAggregator,
    transform_timelines,
    min_aggregate,
)
from tvmeasure.sources.scratch import stage

PROCESS_NAME = "Task Monitor"
MESSAGE_FORMAT_COLUMNS = {"long": "message", "short": "short_message"}
SUCCESS = "SUCCESS"
TRAIL_SEPARATOR = " => "
JSON_HEADERS = '{"Content-type": "application/json"}'

# Failure message templates, formatted with the task name, error code, error message and log trail.
FAILED_STATUS = "FAILED WITH ERROR(%s, %s)"
SHORT_MESSAGE = "Procedure %s failed. (Error Code: %s, Error message: %s)"
LONG_MESSAGE = 'Task "%s" failed. Error: (%s, %s) || LOG: (%s)'

# Log trails are first concatenated in chunks of this many steps to split up very long runs.
_TRAIL_CHUNK_SIZE = 4096


def _concat_ordered_messages(order_column: str) -> Column:
    ordered = F.sort_array(F.collect_set(F.struct(order_column, "message")))
    return F.array_join(ordered["message"], TRAIL_SEPARATOR).alias("message")


def _summarize_runs(log: DataFrame) -> DataFrame:
    """Return each run's ``opening`` step and its first ``failure``, if any."""
    failure = F.when(
        F.isnotnull("error_code"), F.struct("step", "error_code", "error_message")
    )
    return log.groupBy("run_id").agg(
        F.min(F.struct("step", "task_name", "logged_at")).alias("opening"),
        F.min(failure).alias("failure"),
    )


def get_run_outcomes(log: DataFrame) -> DataFrame:
    """Return each run's task, date, first failure (if any) and the log ``trail`` preceding it."""
    errors = log.filter(F.isnotnull("error_code"))
    failed_steps = errors.groupBy("run_id").agg(F.min("step").alias("failed_step"))
    messages = (
        log.filter(F.isnotnull("message"))
        .select("run_id", "step", "message")
        .distinct()
    )
    trails = (
        skew_join(messages, failed_steps, HotKeys.find(log, "run_id"))
        .filter(F.col("step") < F.col("failed_step"))
        .groupBy(
            "run_id",
            F.call_function("div", "step", F.lit(_TRAIL_CHUNK_SIZE)).alias("stretch"),
        )
        .agg(_concat_ordered_messages("step"))
        .groupBy("run_id")
        .agg(_concat_ordered_messages("stretch"))
    )
    runs = _summarize_runs(log).join(trails, "run_id", "left")
    return runs.select(
        "run_id",
        "opening.task_name",
        to_utc_date("opening.logged_at").alias("run_date"),
        F.col("failure.step").alias("failed_step"),
        "failure.error_code",
        F.coalesce("failure.error_message", F.lit("")).alias("error"),
        F.coalesce("message", F.lit("")).alias("trail"),
    )


def alert_message() -> Column:
    """Format the full alert message for a failed run from :func:`get_run_outcomes`."""
    return F.format_string(LONG_MESSAGE, "task_name", "error_code", "error", "trail")


def get_run_statuses(
    log: DataFrame, monitor: str = PROCESS_NAME, message_form: str = "long"
) -> DataFrame:
    """Return each run's status, plus both alert messages and the JSON payload for failed runs.

    The payload contains the ``monitor`` name and the message selected by ``message_form``:
    ``long`` (includes the log trail) or ``short``.
    """
    if message_form not in MESSAGE_FORMAT_COLUMNS:
        raise ValueError(f"message_form must be one of {tuple(MESSAGE_FORMAT_COLUMNS)}")
    is_failed = F.isnotnull("error_code")
    status = F.when(~is_failed, SUCCESS).otherwise(
        F.format_string(FAILED_STATUS, "error_code", "error")
    )
    short_message = F.format_string(SHORT_MESSAGE, "task_name", "error_code", "error")
    payload_message = F.col(MESSAGE_FORMAT_COLUMNS[message_form]).alias("message")
    payload = F.struct(
        F.col("run_date").cast("string").alias("date"), payload_message, "process_name"
    )
    return (
        get_run_outcomes(log)
        .select(
            "run_id",
            "task_name",
            "run_date",
            status.alias("status"),
            F.lit(monitor).alias("process_name"),
            F.when(is_failed, short_message).alias("short_message"),
            F.when(is_failed, alert_message()).alias("message"),
        )
        .withColumn("payload", F.when(F.isnotnull("message"), F.to_json(payload)))
    )


def compute_task_reliability(log: DataFrame) -> DataFrame:
    """Compute each task's failure rate, most common error code, and last failure and success."""
    is_failed = F.isnotnull("error_code")
    run_count = F.col("runs")
    most_common_error = F.min(F.when(is_failed, F.struct(-run_count, "error_code")))[
        "error_code"
    ]
    return (
        _summarize_runs(log)
        .groupBy("opening.task_name", "failure.error_code")
        .agg(F.count("*").alias("runs"), F.max("opening.logged_at").alias("latest"))
        .groupBy("task_name")
        .agg(
            F.sum(run_count).alias("runs"),
            sum_where(is_failed, "runs").alias("failures"),
            most_common_error.alias("commonest_error"),
            F.max(F.when(is_failed, F.col("latest"))).alias("last_failure"),
            F.max(F.when(~is_failed, F.col("latest"))).alias("last_success"),
        )
        .withColumn("failure_rate", F.col("failures") / run_count)
    )


def find_incidents(log: DataFrame) -> DataFrame:
    """Group each task's consecutive failed runs into incidents, keyed by the first run's id."""
    sort_columns = ("logged_at", "run_id")
    next_success = min_aggregate(F.when(~F.col("failed"), F.struct(*sort_columns)))

    def with_recovery(df: DataFrame, running: RunningAggregator) -> DataFrame:
        return running(
            df, ["task_name"], sort_columns, backwards=True, recovery=next_success
        )

    runs = stage(
        _summarize_runs(log).select(
            "run_id", "opening.*", F.isnotnull("failure").alias("failed")
        )
    )
    return (
        transform_timelines(runs, HotKeys.find(runs, "task_name"), with_recovery)
        .filter("failed")
        .groupBy("task_name", "recovery")
        .agg(
            F.min(F.struct(*sort_columns)).alias("first"),
            F.count("*").alias("failed_runs"),
        )
        .select(
            "first.run_id",
            "task_name",
            F.col("first.logged_at").alias("opened_at"),
            "failed_runs",
            F.col("recovery.logged_at").alias("recovered_at"),
        )
    )


def build_failure_requests(statuses: DataFrame) -> DataFrame:
    """Build one webhook request per failed run from :func:`get_run_statuses`."""
    return statuses.filter(F.isnotnull("payload")).select(
        "run_id", F.lit(JSON_HEADERS).alias("headers"), F.col("payload").alias("body")
    )


def _validate_request(headers: str | None, body: str | None) -> tuple[str, int | None]:
    if not is_object_of_strings(headers or ""):
        return "bad_headers", None
    return (
        ("sent", len(json.loads(headers)))
        if is_json(body or "")
        else ("bad_body", None)
    )


def _validate_request_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = list(
            map(
                _validate_request,
                batch["headers"].to_pylist(),
                batch["body"].to_pylist(),
            )
        )
        outcomes = pa.array([outcome for outcome, _ in results], pa.string())
        header_counts = pa.array([count for _, count in results], pa.int32())
        yield batch.append_column("outcome", outcomes).append_column(
            "header_count", header_counts
        )


def build_custom_requests(log: DataFrame) -> DataFrame:
    """Build the webhook requests defined by log steps, with their JSON validation ``outcome``.

    Spark's JSON functions accept trailing text, single quotes or numbers as strings, so these
    few rows are validated in Python instead.
    """
    return (
        log.filter(F.isnotnull("alert_headers") | F.isnotnull("alert_body"))
        .select("run_id", "step", "alert_headers", "alert_body")
        .toDF("run_id", "step", "headers", "body")
        .distinct()
        .mapInArrow(
            _validate_request_batches,
            "run_id bigint, step bigint, headers string, body string, "
            "outcome string, header_count int",
        )
    )
