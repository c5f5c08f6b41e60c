"""Running (prefix) aggregates in arrival order without a single-task window.

A window ordered by arrival with no partition sends every row to one task, and
one hot key (a crawler, a common word) can hold a third of all rows.  Instead,
rows are cut into contiguous arrival buckets:

1. cut points taken from the rows themselves divide the order into buckets of
   about equally many rows, wherever the rows lie;
2. a running aggregate inside each ``(key, bucket)``, partitioned by both;
3. each bucket's total, from a plain aggregate;
4. a running aggregate over the much smaller table of bucket totals,
   exclusive of the current bucket, gives each bucket's *carry*;
5. join the carry back on ``(key, bucket)`` and combine it with the running
   value inside the bucket.

No task sees more than one bucket of one key.  Where a key can have very many
buckets, their totals are summed the same way, in groups of buckets.  The
aggregate must be associative (sum, min, max).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
KEY = "_key"

#: Target rows per arrival bucket.  The bucket table then has about
#: ``rows / ROWS_PER_BUCKET`` rows for each key.
ROWS_PER_BUCKET = 1 << 20
#: Quantiles that cut points are taken from.  More buckets come from equal parts between them.
QUANTILES = 1024


def place_among(value: Column, cuts: Sequence, data_type: str) -> Column:
    """How many of the sorted ``cuts`` are no greater than ``value``, by binary search; 0 for null."""
    if not cuts:
        return F.lit(0)
    sorted_cuts = F.lit(list(cuts)).cast(f"array<{data_type}>")
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    found = lambda at, step: F.get(sorted_cuts, at + step - 1) <= value
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(found(at, step), at + step).otherwise(at))


@dataclass(frozen=True)
class Buckets:
    """Arrival buckets over an integer order column, numbered along it.

    ``cuts`` are the least orders of all buckets but the first, sorted.  With
    ``parts``, each stretch between two of them is divided into so many equal parts.
    """

    order_col: str
    cuts: tuple[int, ...] = ()
    parts: int = 1

    def column(self) -> Column:
        order = F.col(self.order_col)
        at = place_among(order, self.cuts, "bigint")
        if self.parts == 1 or len(self.cuts) < 2:
            return at.alias(BUCKET)
        widths = [max(1, math.ceil((b - a) / self.parts)) for a, b in zip(self.cuts, self.cuts[1:])]
        array = lambda values: F.lit(list(values)).cast("array<bigint>")
        # What lies before the first cut or after the last isn't divided.
        within = F.floor((order - F.get(array(self.cuts), at - 1)) / F.get(array(widths), at - 1))
        within = F.coalesce(F.least(within, F.lit(self.parts - 1)), F.lit(0))
        return (at * self.parts + within).alias(BUCKET)


def plan_buckets(
    df: DataFrame,
    order_col: str = "seq",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    min_buckets: int | None = None,
) -> Buckets:
    """Choose buckets of about equally many rows from quantiles of the order column.

    One small aggregate (quantiles and count) runs here.  Gaps, stray values and
    second ranges of ids change nothing: cut points lie where the rows are.  At least
    ``min_buckets`` buckets (default: four per core) keep small inputs parallel;
    large inputs get about ``rows_per_bucket`` rows per bucket.
    """
    shares = [i / QUANTILES for i in range(QUANTILES + 1)]
    stats = df.agg(
        F.percentile_approx(order_col, shares, 10 * QUANTILES).alias("quantiles"), F.count(order_col).alias("n")
    ).first()
    if stats is None or stats["n"] == 0:
        return Buckets(order_col)
    if min_buckets is None:
        min_buckets = 4 * df.sparkSession.sparkContext.defaultParallelism
    buckets = max(min_buckets, math.ceil(stats["n"] / rows_per_bucket), 1)
    if buckets <= QUANTILES:
        cuts = {int(stats["quantiles"][round(i * QUANTILES / buckets)]) for i in range(1, buckets)}
        return Buckets(order_col, tuple(sorted(cuts)))
    return Buckets(order_col, tuple(sorted(map(int, set(stats["quantiles"])))), math.ceil(buckets / QUANTILES))


def sample_cuts(df: DataFrame, column: str, most: int = QUANTILES - 1) -> list:
    """Sorted cut points for a column of any type: up to ``most`` of its different values, chosen by hash."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    chosen = values.orderBy(F.xxhash64(column), column).limit(most).collect()
    return sorted((r[0] for r in chosen), key=lambda v: v.encode() if isinstance(v, str) else v)


def key_struct(keys: list[str] | tuple[str, ...]) -> Column:
    """A never-null grouping key; null key values stay distinct groups of their own."""
    if not keys:
        return F.lit(True).alias(KEY)
    return F.struct(*[F.col(k) for k in keys]).alias(KEY)


def running(
    df: DataFrame,
    value: Column,
    agg,
    combine,
    out: str,
    keys: list[str] | tuple[str, ...] = (),
    order: list[str] | tuple[str, ...] = ("seq",),
    bucket: Column | None = None,
    inclusive: bool = True,
    groups_of_buckets: Callable[[Column], Column] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``out`` = running ``agg(value)`` per ``keys`` in ``order``.

    ``bucket`` must be non-decreasing along ``order`` (default: seq buckets
    from :func:`plan_buckets`).  ``agg`` maps a column to an aggregate column
    (``F.max``, ``F.sum``, ...); ``combine(carry, inner)`` merges the carry of
    earlier buckets with the running value inside the bucket and must treat a
    null carry as "nothing before".  With ``inclusive=False`` the current row
    is left out.  ``groups_of_buckets`` maps a bucket to the number of a group of
    neighbouring buckets, for keys that occur in very many.  ``tasks`` is the number
    of tasks that sort the rows, if Spark's own would be too few.
    """
    return running_together(df, {out: (value, agg, combine)}, keys, order, bucket, inclusive, groups_of_buckets, tasks)


def running_together(
    df: DataFrame,
    aggregates: dict[str, tuple],
    keys: list[str] | tuple[str, ...] = (),
    order: list[str] | tuple[str, ...] = ("seq",),
    bucket: Column | None = None,
    inclusive: bool = True,
    groups_of_buckets: Callable[[Column], Column] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add several running aggregates in one scan: ``{name: (value, agg, combine)}``, as in :func:`running`."""
    if bucket is None:
        bucket = plan_buckets(df, order[0]).column()
    keyed = df.select("*", key_struct(list(keys)), bucket.alias(BUCKET))
    last = Window.currentRow if inclusive else -1
    upto = Window.partitionBy(KEY, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    parts = list(enumerate(aggregates.values()))
    dealt = keyed.repartition(tasks, KEY, BUCKET) if tasks else keyed
    inner = dealt.select("*", *[agg(value).over(upto).alias(f"_inner{i}") for i, (value, agg, _) in parts])

    # A plain aggregate gives the buckets' totals: it is combined before its
    # shuffle and sorts nothing.
    totals = keyed.groupBy(KEY, BUCKET).agg(*[agg(value).alias(f"_bv{i}") for i, (value, agg, _) in parts])
    rules = [(agg, combine) for _, agg, combine in aggregates.values()]
    carry = _carries(totals, [KEY] if keys else [], rules, groups_of_buckets)
    joined = inner.join(carry, [KEY, BUCKET], "left")
    found = [combine(F.col(f"_carry{i}"), F.col(f"_inner{i}")) for i, (_, _, combine) in parts]
    return joined.select(*df.columns, *[value.alias(name) for name, value in zip(aggregates, found)])


def _carries(
    totals: DataFrame,
    by: list[str],
    rules: list[tuple],
    groups_of_buckets: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """For each key and bucket, the aggregates ``_carry0, ...`` of the key's totals ``_bv0, ...`` in earlier buckets."""

    def earlier(name: str, *keys: str) -> list[Column]:
        window = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        return [agg(F.col(f"_bv{i}")).over(window).alias(f"{name}{i}") for i, (agg, _) in enumerate(rules)]

    if groups_of_buckets is None:
        return totals.select(KEY, BUCKET, *earlier("_carry", *by))
    grouped = totals.withColumn("_group", groups_of_buckets(F.col(BUCKET)))
    inside = grouped.select(KEY, BUCKET, "_group", *earlier("_inside", *by, "_group"))
    sums = [agg(F.col(f"_bv{i}")).alias(f"_bv{i}") for i, (agg, _) in enumerate(rules)]
    of_groups = grouped.groupBy(KEY, F.col("_group").alias(BUCKET)).agg(*sums)
    before = _carries(of_groups, by, rules).withColumnRenamed(BUCKET, "_group")
    both = [combine(F.col(f"_carry{i}"), F.col(f"_inside{i}")).alias(f"_carry{i}") for i, (_, combine) in enumerate(rules)]
    return inside.join(before, [KEY, "_group"]).select(KEY, BUCKET, *both)


def greatest_of(carry: Column, inner: Column) -> Column:
    return F.greatest(carry, inner)


def least_of(carry: Column, inner: Column) -> Column:
    return F.least(carry, inner)


def sum_of(carry: Column, inner: Column) -> Column:
    return F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))
