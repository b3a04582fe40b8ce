"""Retry and resume support for pipeline stages."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import SparkSession

from coldframe.sources.files import RecordLog

Result = TypeVar("Result")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineRun:
    """A single pipeline run, identified by its ``journal`` directory.

    Restarting with the same journal resumes the run; a new run requires a new journal.
    """

    journal: str
    retries: int = 1
    retry_delay_seconds: float = 0.0

    def stage(
        self, spark: SparkSession, name: str, stage_fn: Callable[[], Result]
    ) -> Result:
        """Run ``stage_fn`` unless already completed, and return its JSON-serializable result.

        ``stage_fn`` must be idempotent, as the run can be interrupted before recording the result.
        """
        stage_log = RecordLog(spark, f"{self.journal}/{name}")
        if record := stage_log.latest():
            log.info("stage %s was finished earlier", name)
            return record["result"]
        result = self._attempt(name, stage_fn)
        stage_log.append({"result": result})
        return result

    def _attempt(self, name: str, stage_fn: Callable[[], Result]) -> Result:
        for _ in range(self.retries):
            try:
                return stage_fn()
            except Exception:
                log.exception("stage %s failed and will be retried", name)
                time.sleep(self.retry_delay_seconds)
        return stage_fn()
