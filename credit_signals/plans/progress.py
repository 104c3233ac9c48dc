"""Checkpoint a multi-stage job with marker files so that it can resume after an interruption."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import SparkSession

from credit_signals.errors import CreditSignalsError
from credit_signals.sources.files import Location

_OPENED, _CLOSED = "_opened", "_closed"


class RunAttempt:
    """Resume the latest attempt in ``checkpoint_dir`` if it is open and matches ``run_id``, or start a new one.

    An attempt is closed when its ``with`` block completes or raises ``CreditSignalsError``. The next call then
    reruns the job from the start, since the data may have been fixed. After any other failure, such as a lost
    cluster, the next call resumes the attempt, unless another run has since written to the same directories.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str, run_id: str) -> None:
        attempts_dir = Location(spark, checkpoint_dir)
        last_attempt = max(
            (int(name.partition("_")[0]) for name in attempts_dir.names("[0-9]*_*")),
            default=0,
        )
        self._markers = attempts_dir / f"{last_attempt}_{run_id}"
        if not self._markers.exists() or (self._markers / _CLOSED).exists():
            self._markers = attempts_dir / f"{last_attempt + 1}_{run_id}"
            (self._markers / _OPENED).touch()

    def once(self, stage: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless this attempt already completed ``stage``. It must be safe to retry if interrupted."""
        marker = self._markers / stage
        if not marker.exists():
            action()
            marker.touch()

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self, kind: type | None, error: BaseException | None, traceback: object
    ) -> None:
        if error is None or isinstance(error, CreditSignalsError):
            (self._markers / _CLOSED).touch()
