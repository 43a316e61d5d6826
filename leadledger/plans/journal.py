"""A durable log of each run's job outcomes, stored alongside the warehouse tables."""

import logging
import time
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from leadledger.runs import LoadRun
from leadledger.schemas import Table
from leadledger.sources.files import StorageFolder
from leadledger.sources.scratch import short_lived_scratch
from leadledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"

_ENTRY_SCHEMA = (
    "run string, job string, attempt int, outcome string, seconds double, report string"
)


class Journal:
    """Records the job outcomes of one run, in one small JSON file per job attempt."""

    def __init__(self, warehouse: Warehouse, run: LoadRun, resume: bool = True) -> None:
        self.outcomes: dict[str, str] = {}
        self._warehouse = warehouse
        self._run = run.name
        self._resume = resume
        self._folder = StorageFolder(
            warehouse.spark, f"{warehouse.root}/_journal/{run.name}"
        )

    def perform(
        self, job: str, job_fn: Callable[[], Any], reads: Sequence[Table] = ()
    ) -> None:
        """Run a job and record its result or error.

        When resuming, a job that has succeeded on the current versions of ``reads`` is skipped.
        """
        attempts = [
            self._folder.read_json(x)
            for x in self._folder.names()
            if x.startswith(f"{job}.")
        ]
        inputs = {table.name: self._warehouse.version(table) for table in reads}
        entry = {
            "run": self._run,
            "job": job,
            "attempt": len(attempts) + 1,
            "inputs": inputs,
        }
        started = time.monotonic()

        def record(outcome: str, report: Any = None) -> None:
            result = {
                "outcome": outcome,
                "seconds": time.monotonic() - started,
                "report": report,
            }
            self._folder.create_json(
                f"{job}.{entry['attempt']:04d}.json", entry | result
            )
            self.outcomes[job] = outcome
            log.info("%s %s", job, outcome)

        if self._resume and inputs in (
            x["inputs"] for x in attempts if x["outcome"] == SUCCEEDED
        ):
            record(SKIPPED)
            return
        try:
            with short_lived_scratch():
                report = job_fn()
        except Exception as error:
            record(FAILED, repr(error))
            raise
        record(SUCCEEDED, report)


def read_journal(warehouse: Warehouse) -> DataFrame:
    """Read the journal entries of all runs, with each job's ``report`` as a JSON string."""
    return warehouse.spark.read.json(
        f"{warehouse.root}/_journal/*", schema=_ENTRY_SCHEMA
    )
