"""Row count reconciliation between job steps."""

from pyspark.sql import DataFrame

from bondlake.operators.frames import map_concurrently


class VerificationError(RuntimeError):
    """Raised when a step's output does not reconcile with its input."""


def row_counts(*dfs: DataFrame) -> list[int]:
    """Count the rows of each DataFrame concurrently."""
    counts = map_concurrently(
        dfs[0].sparkSession, range(len(dfs)), lambda i: dfs[i].count()
    )
    return list(counts.values())


def expect_count(description: str, actual: int, expected: int) -> None:
    """Raise `VerificationError` if the actual count differs from the expected count."""
    if actual != expected:
        raise VerificationError(
            f"Expected {expected} {description}, but found {actual}"
        )
