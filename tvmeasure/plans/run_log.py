"""Run logging for multi-stage jobs, with support for resuming an interrupted run."""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from tvmeasure.operators.alerts import FAILED_STATUS, SUCCESS
from tvmeasure.sources import files
from tvmeasure.sources.schemas import SCHEMAS
from tvmeasure.sources.storage import Output

RUNNING = "RUNNING"

# Fallback error code for exceptions without an errno.
UNSPECIFIED_ERROR = 1


def read_run_log(output: Output) -> DataFrame:
    """Read all logged steps as ``run_event`` rows, with the run's ``status`` at each step."""
    schema = f"{SCHEMAS['run_event']}, status string"
    return output.spark.read.schema(schema).json(output.path("run_log"))


class JobRun:
    """A single attempt to run a job.

    An edition is the set of tables from one complete pass. A run resumes the latest edition if
    it is incomplete and has the same ``parameters``, and starts a new one otherwise.
    """

    def __init__(self, output: Output, task_name: str, parameters: str) -> None:
        self._output = output
        self._step = 0
        log_paths = files.glob(output.spark, output.path("run_log/*.json"), last=1)
        last_entry = (
            json.loads(files.read_text(output.spark, log_paths[-1]))
            if log_paths
            else {}
        )
        # Use a timestamp-based id so that alert keys do not collide across output directories.
        self.run_id = max(time.time_ns() // 1000, last_entry.get("run_id", 0) + 1)
        should_resume = (
            last_entry.get("parameters") == parameters
            and last_entry["status"] != SUCCESS
        )
        self._edition = last_entry["edition"] if should_resume else self.run_id
        self._heading = {
            "run_id": self.run_id,
            "task_name": task_name,
            "parameters": parameters,
            "edition": self._edition,
        }

    def stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the named table, computing and writing it unless it exists for this edition."""
        table = self._output.table(name)
        if table.notes().get("edition") == self._edition:
            self._log(RUNNING, message=f"Stage {name} was already finished.")
        else:
            self._log(RUNNING, message=f"Stage {name} started.")
            table.write(compute(), notes={"edition": self._edition})
        return table.read()

    def succeed(self) -> None:
        """Record that the run succeeded."""
        self._log(SUCCESS, message="All stages finished.")

    def fail(self, error: Exception) -> None:
        """Record the error that ended the run."""
        code = getattr(error, "errno", None) or UNSPECIFIED_ERROR
        message = str(error)
        self._log(
            FAILED_STATUS % (code, message), error_code=code, error_message=message
        )

    def _log(self, status: str, **details: str | int) -> None:
        self._step += 1
        now = (
            datetime.now(timezone.utc)
            .replace(tzinfo=None)
            .isoformat(timespec="milliseconds")
        )
        entry = {
            **self._heading,
            "step": self._step,
            "logged_at": now,
            "status": status,
            **details,
        }
        path = self._output.path(f"run_log/{self.run_id:019d}-{self._step:04d}.json")
        files.create_text(self._output.spark, path, json.dumps(entry))
