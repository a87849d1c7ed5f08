"""As-of lookups: the newest value known at a time, without pairing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def newest_up_to(asked: DataFrame, values: DataFrame, by: str, time: str,
                 columns: Sequence[str]) -> DataFrame:
    """``(by, time, *columns)`` for every asked ``(by, time)``: the ``columns`` of the
    value with the greatest time that is not later, null without one.

    Questions and values are put in one order per key, and each question takes the
    last value before it.  ``values`` hold one row per ``by`` and ``time``; pass
    distinct questions, so that a frequent key costs no more than its distinct times.
    """
    value = F.struct(*columns)
    known = values.select(by, time, value.alias("_value"), F.lit(False).alias("_asked"))
    questions = asked.select(by, time, F.lit(None).cast(known.schema["_value"].dataType).alias("_value"),
                             F.lit(True).alias("_asked"))
    so_far = Window.partitionBy(by).orderBy(time, "_asked").rowsBetween(Window.unboundedPreceding, 0)
    return (known.unionByName(questions)
            .withColumn("_value", F.last("_value", ignorenulls=True).over(so_far))
            .where("_asked").select(by, time, "_value.*"))
