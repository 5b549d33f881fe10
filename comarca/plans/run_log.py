"""Audit log of stage outcomes for each pipeline run."""

import itertools
import logging
import time
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.operators.cleaning import union_by_name
from comarca.plans.lake import Lake
from comarca.sources.datasets import COUNTRY_COL

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

RUN_LOG_SCHEMA = """
    run_id string, stage string, attempt int, country_id long, status string, error string, logged_at timestamp"""


class RunLog:
    """Runs the stages of one job and appends their outcomes to the lake's `run_log` table.

    Each attempt writes one 'succeeded' or 'failed' row with a null country. A successful attempt also writes
    one row per distinct country and status. A run that was killed has no 'succeeded' row.
    """

    def __init__(self, lake: Lake, pause_seconds: float = 2.0) -> None:
        self.run_id = uuid.uuid4().hex
        self.table = lake.table("run_log", RUN_LOG_SCHEMA)
        self._pause_seconds = pause_seconds

    def run(
        self,
        stage: str,
        stage_fn: Callable[[], Result],
        statuses: Callable[[Result], DataFrame] = lambda df: df,
        attempts: int = 1,
    ) -> Result:
        """Call `stage_fn` up to `attempts` times, retrying failures with linear backoff.

        `statuses` extracts a DataFrame with `country_id` and `status` columns from the result.
        """
        for attempt in itertools.count(1):
            logger.info("Starting %s, attempt %d of %d", stage, attempt, attempts)
            try:
                result = stage_fn()
            except Exception as error:
                self._record(
                    stage,
                    attempt,
                    self._outcome("failed", f"{type(error).__name__}: {error}"),
                )
                if attempt >= attempts:
                    raise
                logger.exception("Attempt %d at %s failed", attempt, stage)
                time.sleep(self._pause_seconds * attempt)
            else:
                country_statuses = (
                    statuses(result).select(COUNTRY_COL, "status").distinct()
                )
                self._record(
                    stage,
                    attempt,
                    union_by_name([self._outcome("succeeded", None), country_statuses]),
                )
                return result

    def _outcome(self, status: str, error: str | None) -> DataFrame:
        outcome_cols = {
            COUNTRY_COL: F.lit(None),
            "status": F.lit(status),
            "error": F.lit(error),
        }
        return self.table.spark.range(1, numPartitions=1).withColumns(outcome_cols)

    def _record(self, stage: str, attempt: int, outcomes: DataFrame) -> None:
        run_metadata = {
            "run_id": F.lit(self.run_id),
            "stage": F.lit(stage),
            "attempt": F.lit(attempt),
        }
        self.table.append(
            outcomes.withColumns({**run_metadata, "logged_at": F.current_timestamp()})
        )
