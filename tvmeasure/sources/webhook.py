"""Posting rows to a webhook from the executors, with a log that prevents posting twice."""

from __future__ import annotations

import json
import warnings
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from http import client
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvmeasure.session import get_shuffle_partitions
from tvmeasure.sources import files

IDEMPOTENCY_HEADER = "Idempotency-Key"


@dataclass(frozen=True)
class Post:
    """One request. The receiver should act once per ``idempotency_key``."""

    url: str = field(repr=False)
    headers: Mapping[str, str]
    body: str
    idempotency_key: str


class Receipt(NamedTuple):
    """A status with the transport's own record of the post, which is then logged in its place."""

    status: int
    headers: Mapping[str, str]
    body: str


Transport = Callable[[Post], int | Receipt]


class Unsendable(ValueError):
    """A post that HTTP cannot carry, so that trying again is pointless."""


class HttpTransport(AbstractContextManager):
    """Posts over one connection and returns any status; a redirect is not followed."""

    def __init__(self, timeout_seconds: float = 30) -> None:
        self._timeout = timeout_seconds
        self._connection: client.HTTPConnection | None = None

    def __call__(self, post: Post) -> int:
        was_open = self._connection is not None
        try:
            return self._send(post)
        except ConnectionError:
            # The server may have closed an idle connection.
            if was_open:
                return self._send(post)
            raise

    def __exit__(self, *error: object) -> None:
        if self._connection is not None:
            self._connection.close()
            self._connection = None

    def _send(self, post: Post) -> int:
        address = urlsplit(post.url)
        if self._connection is None:
            kind = (
                client.HTTPConnection
                if address.scheme == "http"
                else client.HTTPSConnection
            )
            self._connection = kind(address.netloc, timeout=self._timeout)
        target = address._replace(
            scheme="", netloc="", path=address.path or "/", fragment=""
        )
        headers = {**post.headers, IDEMPOTENCY_HEADER: post.idempotency_key}
        try:
            self._connection.request(
                "POST", target.geturl(), post.body.encode(), headers
            )
            response = self._connection.getresponse()
            response.read()
            return response.status
        except (OSError, client.HTTPException):
            self.__exit__()
            raise
        except ValueError:
            self.__exit__()
            raise Unsendable from None


def rehearsal_transport(post: Post) -> Receipt:
    """Record a post as it would go out, and refuse every tenth run to show both kinds of answer."""
    run_id = int(post.idempotency_key.partition(":")[0])
    return Receipt(500 if run_id % 10 == 0 else 200, dict(post.headers), post.body)


@dataclass(frozen=True)
class Webhook:
    """Where and how to post. The address is a secret and is never stored or printed.

    Each ``name`` has its own delivery log, so what was posted to one webhook is still due at
    another. ``senders`` is the number of tasks that post, by default that of any other shuffle.
    Every task has its own copy of the transport, and enters it if it is a context manager.
    """

    url: str = field(repr=False)
    transport: Transport = field(default_factory=HttpTransport)
    name: str = "default"
    senders: int | None = None

    def attempt(self, headers: str, body: str, idempotency_key: str) -> dict[str, str]:
        """Make one post, and return what the log has to say about it."""
        try:
            answer = self.transport(
                Post(self.url, json.loads(headers), body, idempotency_key)
            )
        except (OSError, client.HTTPException, ValueError) as error:
            # Its text may quote the address, and raising it would repeat the task's other posts.
            return {"failure": type(error).__name__}
        if not isinstance(answer, tuple):
            return {"status_code": str(answer)}
        status, headers, body = answer
        return {
            "status_code": str(status),
            "headers": json.dumps(headers),
            "body": body,
        }


DRY_RUN_WEBHOOK = Webhook(
    "https://webhook.invalid/rehearsal", rehearsal_transport, name="rehearsal"
)


def send_pending_requests(
    requests: DataFrame, keys: Sequence[str], webhook: Webhook, log_path: str
) -> DataFrame:
    """Post the ``headers`` and ``body`` of each request that the log holds no answer for.

    Returns all logged posts with their ``status_code``. Any answer, also a refusal or a redirect,
    is final. A post that got none has the class of its error as ``failure`` and raises a warning.
    The next call tries it again unless it is :class:`Unsendable`. A task that is lost before its
    part of the log is committed posts again, under the same idempotency keys.
    """
    spark, keys = requests.sparkSession, list(keys)
    own_log = f"{log_path}/webhook={webhook.name}"
    outcome = dict.fromkeys(["status_code", "failure"], F.lit(None).cast("string"))
    requests = requests.select(*keys, "headers", "body").withColumns(outcome)
    is_final = F.isnotnull("status_code") | (F.col("failure") == Unsendable.__name__)

    def logged() -> DataFrame:
        return spark.read.schema(requests.schema).parquet(own_log)

    def post(row: dict) -> dict:
        key = ":".join(str(row[name]) for name in keys)
        return row | webhook.attempt(row["headers"], row["body"], key)

    def post_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport = webhook.transport
        with (
            transport
            if isinstance(transport, AbstractContextManager)
            else nullcontext()
        ):
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(map(post, batch.to_pylist())), batch.schema
                )

    if files.glob(spark, own_log):
        requests = requests.join(logged().filter(is_final), keys, "left_anti")
    (
        requests.repartition(webhook.senders or get_shuffle_partitions(spark), *keys)
        .mapInArrow(post_all, requests.schema)
        .write.mode("append")
        # Each task's answers enter the log as it finishes, even if the job as a whole does not.
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .parquet(own_log)
    )
    reported = ("status_code", "failure", "headers", "body")
    attempt = F.max(F.struct(is_final, *reported)).alias("attempt")
    posts = (
        logged()
        .groupBy(*keys)
        .agg(attempt)
        .select(*keys, *[f"attempt.{n}" for n in reported])
    )
    if (
        unanswered := posts.filter(F.isnotnull("failure"))
        .groupBy("failure")
        .count()
        .collect()
    ):
        warnings.warn(
            f"posts without an answer, by cause: {dict(unanswered)}", stacklevel=2
        )
    return posts
