"""Positions and running totals in groups of any size.

A window over a whole group would put all its rows into one task.  Here rows are dealt out by ranges
of their order, so a large group spans many parts.  Windows then cover one part, and the totals of
earlier parts are added, of which there are as many as there are parts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodcast.llm.documents import stored


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Store rows sorted by some columns, nulls first, with their ``part`` and their place ``at``.

    ``at`` ascends over all parts, with gaps between them.
    """
    at = F.monotonically_increasing_id()
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(dealt.withColumns({"part": F.spark_partition_id(), "at": at}), "ordered")


def running(
    ordered: DataFrame,
    group: str,
    totals: dict[str, Column],
    combined: Callable[[str], Column],
    plus: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add totals over each row and the earlier ones of its group, as the columns that ``totals`` names.

    ``ordered`` comes from ``in_order`` with the group first, which is not null.  ``totals`` has aggregates of
    rows, ``combined`` aggregates a column of such totals, and ``plus`` adds up two of them.
    """
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    of_parts = ordered.groupBy(group, "part").agg(*[total.alias(name) for name, total in totals.items()])
    earlier = [F.coalesce(combined(name).over(before), F.lit(0)).alias(f"earlier_{name}") for name in totals]
    within = Window.partitionBy(group, "part").orderBy("at")
    joined = ordered.withColumns({name: total.over(within) for name, total in totals.items()}).join(
        of_parts.select(group, "part", *earlier), [group, "part"]
    )
    return joined.withColumns({name: plus(F.col(name), F.col(f"earlier_{name}")) for name in totals}).drop(
        *[f"earlier_{name}" for name in totals]
    )


def positions(ordered: DataFrame, group: str, name: str = "position") -> DataFrame:
    """Number the rows of each group from 0."""
    counted = running(ordered, group, {name: F.count(F.lit(1))}, F.sum, lambda a, b: a + b)
    return counted.withColumn(name, F.col(name) - 1)
