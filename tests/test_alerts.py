"""Tests for alert messages and delivery. No test opens a network connection."""

from __future__ import annotations

import io
import json
from http import client
from pathlib import Path
from unittest.mock import MagicMock
from uuid import uuid4

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import at, collect_sorted_rows, create_tables
from tvmeasure.functions.json_text import is_json
from tvmeasure.plans.alerts import jobs as alerts
from tvmeasure.sources.webhook import DRY_RUN_WEBHOOK, Webhook

# This URL, like the log messages and malformed JSON below, is synthetic test data.
WEBHOOK_URL = "https://hooks.example.invalid/made-up-secret"


def make_step(run_id, step, message=None, **overrides):
    defaults = {"task_name": "load", "logged_at": at("2024-01-10 23:00")}
    return {"run_id": run_id, "step": step, "message": message, **defaults, **overrides}


def make_recording_webhook(posts_dir: Path, unreachable=()):
    """Create a webhook that records posts to a directory and times out for `unreachable` keys."""
    posts_dir.mkdir(exist_ok=True)

    def transport(post):
        if post.idempotency_key in unreachable:
            raise TimeoutError(f"no answer from {post.url}")
        record = [post.idempotency_key, post.url, post.headers, post.body]
        (posts_dir / uuid4().hex).write_text(json.dumps(record))
        return 500 if post.idempotency_key == "2" else 200

    return Webhook(WEBHOOK_URL, transport)


def read_recorded_posts(posts_dir: Path):
    return sorted(
        (json.loads(file.read_text()) for file in posts_dir.iterdir()),
        key=lambda p: p[0],
    )


def test_alert_includes_first_failure_and_only_preceding_steps(spark, out):
    run_events = [
        make_step(1, 9000, "c", error_code=5, error_message="later"),
        make_step(1, 5000, "failing", error_code=0, error_message='no "rows"'),
        make_step(1, 4999, "b"),
        make_step(1, 4999, "b"),
        make_step(1, 2),
        make_step(1, 1, "a"),
        make_step(2, 1, "fine"),
    ]
    statuses_df = alerts.failure_alerts(
        spark, create_tables(spark, run_event=run_events), output=out.folder
    )
    failed_run, successful_run = statuses_df.orderBy("run_id").collect()
    assert failed_run.status == 'FAILED WITH ERROR(0, no "rows")'
    assert failed_run.short_message == (
        'Procedure load failed. (Error Code: 0, Error message: no "rows")'
    )
    assert json.loads(failed_run.payload) == {
        "date": "2024-01-10",
        "process_name": "Task Monitor",
        "message": 'Task "load" failed. Error: (0, no "rows") || LOG: (a => b)',
    }
    assert (successful_run.status, successful_run.message, successful_run.payload) == (
        "SUCCESS",
        None,
        None,
    )
    assert out.table("failure_alerts").read().collect() == [failed_run]


def test_restart_retries_only_posts_without_a_response(spark, out, tmp_path):
    posts_dir = tmp_path / "received"
    failures = [
        make_step(run_id, 1, error_code=1, error_message="é\n📺")
        for run_id in (1, 1, 2, 3)
    ]
    tables = create_tables(spark, run_event=[*failures, make_step(4, 1, "fine")])

    def deliver_alerts(webhook):
        deliveries_df = alerts.alert_delivery(
            spark, tables, webhook=webhook, output=out.folder
        )
        return collect_sorted_rows(deliveries_df, "run_id", "status_code")

    assert deliver_alerts(DRY_RUN_WEBHOOK) == [(1, "200"), (2, "200"), (3, "200")]
    with pytest.warns(UserWarning, match="'TimeoutError': 1"):
        assert deliver_alerts(make_recording_webhook(posts_dir, unreachable=["3"])) == [
            (1, "200"),
            (2, "500"),
            (3, None),
        ]
    assert (
        deliver_alerts(make_recording_webhook(posts_dir))
        == deliver_alerts(make_recording_webhook(posts_dir))
        == [(1, "200"), (2, "500"), (3, "200")]
    )

    posts = read_recorded_posts(posts_dir)
    assert [post[:3] for post in posts] == [
        [key, WEBHOOK_URL, {"Content-type": "application/json"}] for key in "123"
    ]
    assert "é\n📺" in json.loads(posts[0][3])["message"]
    delivery_log = spark.read.parquet(out.path("alert_deliveries")).collect()
    assert "made-up-secret" not in repr(delivery_log) + repr(
        make_recording_webhook(posts_dir)
    )


def test_custom_alerts_require_strict_json(spark, out, tmp_path):
    invalid_headers = [None, "", "[]", "null", "{'a': 'b'}", "{} x"]
    invalid_headers += ['{"a": 1}', '{"a": null}', '{"a": {}}']
    invalid_bodies = [
        None,
        "",
        " ",
        "NaN",
        "-Infinity",
        "01",
        "[1,]",
        "1 2",
        '"\t"',
        "\ufeff1",
        "٣",
    ]
    valid_bodies = [
        "null",
        " 1e400 ",
        '"text"',
        '{"a": 1, "a": 2}',
        "9" * 5000,
        "[2.50]",
    ]
    valid_bodies.append('[{"a":' * 20_000 + "1" + "}]" * 20_000)
    cases = [(headers, "1", "bad_headers") for headers in invalid_headers]
    cases += [("{}", body, "bad_body") for body in invalid_bodies]
    cases += [('{"a": "1", "a": "2", "A": ""}', body, "sent") for body in valid_bodies]
    run_events = [
        make_step(1, n, alert_headers=case[0], alert_body=case[1])
        for n, case in enumerate(cases)
    ]
    tables = create_tables(
        spark,
        run_event=[*run_events, *run_events, make_step(1, 99, "asks for nothing")],
    )
    expected = [
        (
            1,
            n,
            outcome,
            *(("200", 2, body) if outcome == "sent" else (None, None, None)),
        )
        for n, (_, body, outcome) in enumerate(cases)
    ]

    posts_dir = tmp_path / "received"
    for _ in range(2):
        outcomes_df = alerts.custom_alert_delivery(
            spark, tables, webhook=make_recording_webhook(posts_dir), output=out.folder
        )
        assert collect_sorted_rows(outcomes_df) == expected
    assert [post[2:] for post in read_recorded_posts(posts_dir)] == [
        [{"a": "2", "A": ""}, b] for b in valid_bodies
    ]
    assert out.table("custom_alert_quarantine").read().count() == len(
        invalid_headers + invalid_bodies
    )


@settings(max_examples=3000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*'[]{},: 1-.e"', '"a"', '{"a":', "[1", "null"]), max_size=7
    )
)
def test_is_json_matches_stdlib_parser(fragments):
    try:
        json.loads("".join(fragments))
    except ValueError:
        assert not is_json("".join(fragments))
    else:
        assert is_json("".join(fragments))


def test_http_posts_reuse_connection_and_return_any_status_code(monkeypatch):
    def make_response(status):
        return io.BytesIO(
            b"HTTP/1.1 %d x\r\nLocation: /\r\nContent-Length: 0\r\n\r\n" % status
        )

    def fake_connect(connection):
        connection.sock = mock_socket
        connection_timeouts.append(connection.timeout)

    mock_socket = MagicMock()
    connection_timeouts = []
    webhook = Webhook(WEBHOOK_URL)
    mock_socket.makefile.side_effect = [
        make_response(200),
        make_response(500),
        make_response(302),
        io.BytesIO(),
        make_response(201),
    ]
    monkeypatch.setattr(client.HTTPSConnection, "connect", fake_connect)
    with webhook.transport:
        status_codes = [
            webhook.attempt('{"A": "b"}', '"é"', key)["status_code"] for key in "123"
        ]
        assert (status_codes, connection_timeouts) == (["200", "500", "302"], [30])
        assert (webhook.attempt("{}", "1", "4"), len(connection_timeouts)) == (
            {"status_code": "201"},
            2,
        )
        assert webhook.attempt('{"A": "b\\nc"}', "1", "5") == {"failure": "Unsendable"}
    raw_requests = b"".join(
        call.args[0] for call in mock_socket.sendall.call_args_list
    ).decode()
    assert (
        raw_requests.count("POST /made-up-secret HTTP/1.1") == 5
        and "GET" not in raw_requests
    )
    assert 'A: b\r\nIdempotency-Key: 3\r\n\r\n"é"' in raw_requests


def test_webhook_requires_output_and_reports_unanswered_posts(spark, out, tmp_path):
    tables = create_tables(
        spark, run_event=[make_step(1, 1, alert_headers="{}", alert_body="1")]
    )
    webhook = make_recording_webhook(tmp_path / "received", unreachable=["1:1"])
    with pytest.raises(ValueError, match="needs an output"):
        alerts.custom_alert_delivery(spark, tables, webhook=webhook)
    with pytest.warns(UserWarning, match="TimeoutError"):
        outcomes_df = alerts.custom_alert_delivery(
            spark, tables, webhook=webhook, output=out.folder
        )
    assert collect_sorted_rows(outcomes_df, "outcome", "status_code") == [
        ("unanswered", None)
    ]


def test_groups_consecutive_failures_into_one_incident(spark):
    error_codes = {10: 1, 11: 2, 12: None, 13: 3}
    run_events = [
        make_step(
            run_id, 1, error_code=error_codes[run_id], logged_at=at(f"2024-01-{run_id}")
        )
        for run_id in error_codes
    ]
    deliveries_df = alerts.incident_alert_delivery(
        spark, create_tables(spark, run_event=run_events), monitor="Mine"
    )
    columns = ("run_id", "failed_runs", "recovered_at", "process_name", "status_code")
    assert collect_sorted_rows(deliveries_df, *columns) == [
        (10, 2, at("2024-01-12"), "Mine", "500"),
        (13, 1, None, "Mine", "200"),
    ]
    assert all(
        row.message.startswith("Procedure load failed.")
        for row in deliveries_df.collect()
    )
