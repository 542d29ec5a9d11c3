"""Business limits stored as data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ABSENCE_RULE = "MAX_ABSENCE"


def active_threshold(limits: DataFrame, rule_key: str = ABSENCE_RULE) -> DataFrame:
    """The usable threshold of one rule: at most one row ``(threshold)``.

    A rule is usable when its key matches exactly (keys are case-sensitive),
    ``active`` is exactly ``'Y'`` and the threshold is non-NULL.  Rule keys are
    unique, so the result has zero or one row.
    """
    return (
        limits.where(
            (F.col("rule_key") == F.lit(rule_key))
            & (F.col("active") == F.lit("Y"))
            & F.col("threshold").isNotNull()
        )
        .select("threshold")
    )
