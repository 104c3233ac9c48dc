"""Exceptions that abort a job. The CLI converts each into an error message and a non-zero exit code."""

from typing import NamedTuple


class CheckFailure(NamedTuple):
    """A failed check. For row-level checks, ``observed`` is the violation rate and ``violations`` is the row count."""

    check: str
    column: str | None
    observed: float | None
    violations: int | None

    @property
    def title(self) -> str:
        """The check's name, with its column if it has one."""
        return f"{self.check}({self.column})" if self.column else self.check

    def __str__(self) -> str:
        count_text = "" if self.violations is None else f"count {self.violations}, "
        observed_text = "nothing" if self.observed is None else f"{self.observed:.6g}"
        return f"{self.title}: {count_text}observed {observed_text}"


class CreditSignalsError(Exception):
    """Base class for errors caused by data or configuration. An aborted pipeline records the error's ``status``."""

    status = "failed"


class MissingColumnsError(CreditSignalsError, ValueError):
    """A table is missing required columns."""


class InvalidDateError(CreditSignalsError, ValueError):
    """A job was given an invalid date or date range."""


class QualityGateError(CreditSignalsError):
    """A table failed data quality checks that must pass before it is written.

    ``findings`` are in the order the checks were declared; ``failures`` holds their ``(check, column)`` pairs.
    """

    status = "gate_failed"

    def __init__(self, findings: list[CheckFailure]) -> None:
        self.findings = findings
        self.failures = [finding[:2] for finding in findings]
        summary = "failed checks: " + ", ".join(finding.title for finding in findings)
        super().__init__("\n  ".join([summary, *map(str, findings)]))


class ImplausibleModelError(QualityGateError):
    """A model has a coefficient with the wrong sign, or its discriminatory power is too low or suspiciously high."""

    status = "implausible"


class NotReadyError(CreditSignalsError):
    """A table, or its rows for a requested date, has not been published yet."""

    status = "not_ready"


class SingleClassError(CreditSignalsError):
    """The data has only one class, but training and evaluation require both defaults and non-defaults."""

    status = "one_class"


class ConvergenceError(CreditSignalsError):
    """Model fitting did not converge."""
