"""Running keyed aggregates over a click log in arrival (``seq``) order, and
their final (whole-log) forms.

Each running operator emits one row per input row holding the result so far,
as a keyed stream reduce does.  All of them go through the bucketed prefix
scan of :mod:`clickwave.operators.prefix`, so no task ever holds more than one
arrival bucket of one key, however hot the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwave.operators import prefix
from clickwave.operators.transforms import tokenize_words

#: Lines per word-count bucket within a file.
LINES_PER_BUCKET = 1024


def running_user_clicks(
    clicks: DataFrame, user_col: str = "user_name", plan: prefix.Buckets | None = None
) -> DataFrame:
    """After each click, the number of clicks its user has made so far.

    Columns: ``at_seq, user_name, clicks``.  A null user is one user.
    """
    rows = clicks.select("seq", user_col)
    plan = plan or prefix.plan_buckets(rows, "seq")
    out = prefix.running(
        rows,
        F.lit(1).cast("long"),
        F.sum,
        prefix.sum_of,
        "clicks",
        keys=[user_col],
        bucket=plan.column(),
    )
    return out.select(F.col("seq").alias("at_seq"), user_col, "clicks")


def running_click_leader(clicks: DataFrame, user_col: str = "user_name") -> tuple[DataFrame, DataFrame]:
    """After each click, the user with the most clicks so far.

    Ties go to the newer record: the running count with the greater ``seq``.
    Returns ``(leaders, per_user)``: leaders has ``at_seq, leader, clicks``;
    per_user is the running click count of every row (the side output).
    """
    # One bucket plan serves both scans: planning the second from the first
    # scan's output would run the whole first scan just for its seq range.
    plan = prefix.plan_buckets(clicks.select("seq"), "seq")
    per_user = running_user_clicks(clicks, user_col, plan)
    return leaders_so_far(per_user, user_col, plan), per_user


def leaders_so_far(per_user: DataFrame, user_col: str = "user_name", plan: prefix.Buckets | None = None) -> DataFrame:
    """The running leader, given every user's running click count as ``at_seq, user_name, clicks``.

    The counts are read twice, so hand over a stored table where there is one.
    """
    ranked = per_user.select(
        "at_seq",
        F.struct(F.col("clicks"), F.col("at_seq").alias("seq"), F.col(user_col).alias("user")).alias("s"),
    )
    best = prefix.running(
        ranked.withColumnRenamed("at_seq", "seq"),
        F.col("s"),
        F.max,
        prefix.greatest_of,
        "best",
        bucket=plan.column() if plan else None,
    )
    return best.select(
        F.col("seq").alias("at_seq"),
        F.col("best.user").alias("leader"),
        F.col("best.clicks").alias("clicks"),
    )


def _record(clicks: DataFrame) -> DataFrame:
    return clicks.where(F.col("ts").isNotNull())


def running_min_by_time(clicks: DataFrame) -> DataFrame:
    """After each click with a time, the whole record with the least time so far.

    Equal times go to the first to arrive.  Columns: ``at_seq, seq, user_name, url, ts``.
    """
    rec = F.struct("ts", "seq", "user_name", "url")
    out = prefix.running(_record(clicks), rec, F.min, prefix.least_of, "best")
    return out.select(F.col("seq").alias("at_seq"), "best.seq", "best.user_name", "best.url", "best.ts")


def running_max_by_time(clicks: DataFrame) -> DataFrame:
    """After each click with a time, the whole record with the greatest time so far.

    Equal times go to the first to arrive (``~seq`` reverses the order
    without overflow).  Columns: ``at_seq, seq, user_name, url, ts``.
    """
    rec = F.struct("ts", F.bitwise_not("seq").alias("rev"), "seq", "user_name", "url")
    out = prefix.running(_record(clicks), rec, F.max, prefix.greatest_of, "best")
    return out.select(F.col("seq").alias("at_seq"), "best.seq", "best.user_name", "best.url", "best.ts")


def running_max_field(clicks: DataFrame) -> DataFrame:
    """After each click with a time, the greatest time so far, carried on the
    other fields of the first click (only the named field advances).

    Columns: ``at_seq, seq, user_name, url, max_ts``.
    """
    rows = _record(clicks)
    # The first click is the same for every row: one aggregate finds it.
    first = rows.agg(F.min(F.struct("seq", "user_name", "url"))).scalar()
    timed = prefix.running(rows.select("seq", "ts"), F.col("ts"), F.max, prefix.greatest_of, "max_ts")
    both = timed.withColumn("first", first)
    return both.select(F.col("seq").alias("at_seq"), "first.seq", "first.user_name", "first.url", "max_ts")


def running_url_sets(clicks: DataFrame, user_col: str = "user_name", url_col: str = "url") -> DataFrame:
    """After each click, the sorted set of distinct non-null URLs its user has
    visited so far, emitted even when unchanged.

    Each ``(user, url)`` enters the set at its first arrival.  A user's URLs are
    sorted once, with their first arrivals; every click then keeps the entries
    that arrived by its own seq, so no row sorts anything.  The sorted list is
    joined to the clicks per ``(user, arrival bucket)``, so a hot user's clicks
    are spread over many tasks.  Columns: ``at_seq, user_name, urls``.
    """
    rows = clicks.select("seq", user_col, url_col)
    plan = prefix.plan_buckets(rows, "seq")
    keyed = rows.select("seq", user_col, prefix.key_struct([user_col]), plan.column())
    firsts = (
        rows.where(F.col(url_col).isNotNull())
        .groupBy(prefix.key_struct([user_col]), url_col)
        .agg(F.min("seq").alias("first_seq"))
    )
    sorted_urls = firsts.groupBy(prefix.KEY).agg(
        F.array_sort(F.collect_list(F.struct(F.col(url_col).alias("u"), F.col("first_seq").alias("f")))).alias("_urls")
    )
    # One copy of a user's list per arrival bucket holding the user's clicks,
    # cut to the URLs that arrived before the bucket ended.
    buckets = keyed.groupBy(prefix.KEY, prefix.BUCKET).agg(F.max("seq").alias("_last"))
    per_bucket = buckets.join(sorted_urls, prefix.KEY, "left").select(
        prefix.KEY,
        prefix.BUCKET,
        F.filter(F.coalesce("_urls", F.array().cast("array<struct<u:string,f:bigint>>")), lambda e: e["f"] <= F.col("_last")).alias("_urls"),
    )
    joined = keyed.join(per_bucket, [prefix.KEY, prefix.BUCKET], "left")
    so_far = F.transform(F.filter("_urls", lambda e: e["f"] <= F.col("seq")), lambda e: e["u"])
    return joined.select(F.col("seq").alias("at_seq"), user_col, so_far.alias("urls"))


def running_word_count(lines: DataFrame) -> DataFrame:
    """Running count of each word in ``(file_name, line_no, pos)`` order.

    One row per token: ``file_name, line_no, pos, word, running_count``.
    Buckets are runs of lines within a file, and runs of files are groups of
    buckets, so a common word is spread over many tasks, and so are its totals.
    """
    tokens = tokenize_words(lines).select("file_name", "line_no", "pos", "word")
    bucket = F.struct(F.col("file_name"), F.expr(f"line_no div {LINES_PER_BUCKET}"))
    files = prefix.sample_cuts(lines, "file_name")
    in_groups = lambda b: prefix.place_among(b["file_name"], files, "string")
    out = prefix.running(
        tokens,
        F.lit(1).cast("long"),
        F.sum,
        prefix.sum_of,
        "running_count",
        keys=["word"],
        order=("file_name", "line_no", "pos"),
        bucket=bucket,
        # The buckets of fewer files than there are groups need none.
        groups_of_buckets=in_groups if len(files) == prefix.QUANTILES - 1 else None,
    )
    return out.select("file_name", "line_no", "pos", "word", "running_count")


CLICK = ("seq", "user_name", "url", "ts")


def click_journal(rows: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """With every click, the leading user and the first, earliest and latest click so far.

    ``rows`` are clicks with ``user_clicks, user_urls, new_url``, their users' totals so
    far.  ``before`` is the last row of the journal that they continue, if any.
    Columns: ``at_seq, user_name, user_clicks, user_urls, new_url, leader,
    leader_clicks, first_click, earliest_click, latest_click``.
    """
    whole = {name: F.when(F.col("ts").isNotNull(), F.struct(*CLICK)) for name in ("first", "earliest", "latest")}
    own = rows.select(
        F.col("seq").alias("at_seq"), "user_name", "user_clicks", "user_urls", "new_url",
        F.struct(F.col("user_clicks").alias("clicks"), "seq", F.col("user_name").alias("user")).alias("lead"),
        *[click.alias(f"{name}_click") for name, click in whole.items()],
    )
    plan = prefix.plan_buckets(own, "at_seq")
    if before is not None:
        # The state so far goes in as a row that comes first.
        lead = F.struct(F.col("leader_clicks").alias("clicks"), F.col("at_seq").alias("seq"), F.col("leader").alias("user"))
        own = own.withColumn("carried", F.lit(False)).unionByName(
            before.withColumn("lead", lead).drop("leader", "leader_clicks").withColumn("carried", F.lit(True))
        )
    else:
        own = own.withColumn("carried", F.lit(False))
    timed = lambda name, *order: F.when(F.col(name).isNotNull(), F.struct(*order, F.col(name).alias("click")))
    by_time = lambda name, seq: timed(name, F.col(f"{name}.ts").alias("ts"), seq.alias("seq"))
    found = prefix.running_together(
        own,
        {
            "best": (F.col("lead"), F.max, prefix.greatest_of),
            "first": (F.col("first_click"), F.min, prefix.least_of),
            "earliest": (by_time("earliest_click", F.col("earliest_click.seq")), F.min, prefix.least_of),
            "latest": (by_time("latest_click", F.bitwise_not("latest_click.seq")), F.max, prefix.greatest_of),
        },
        order=("at_seq",),
        bucket=plan.column(),
    )
    return found.where("not carried").select(
        "at_seq", "user_name", "user_clicks", "user_urls", "new_url",
        F.col("best.user").alias("leader"), F.col("best.clicks").alias("leader_clicks"),
        F.col("first").alias("first_click"), F.col("earliest.click").alias("earliest_click"),
        F.col("latest.click").alias("latest_click"),
    )


# --- final (whole-log) forms -------------------------------------------------


def user_click_counts(clicks: DataFrame, user_col: str = "user_name") -> DataFrame:
    """Total clicks per user; a null user is one user.  Columns: ``user_name, clicks``."""
    return clicks.groupBy(user_col).agg(F.count(F.lit(1)).alias("clicks"))


def top_click_user(clicks: DataFrame, user_col: str = "user_name") -> DataFrame:
    """The user with the most clicks; ties go to the user whose last click is newer.

    Columns: ``leader, clicks``.
    """
    per_user = clicks.groupBy(user_col).agg(F.count(F.lit(1)).alias("clicks"), F.max("seq").alias("last"))
    best = per_user.agg(F.max(F.struct("clicks", "last", F.col(user_col).alias("u"))).alias("b"))
    return best.where(F.col("b").isNotNull()).select(F.col("b.u").alias("leader"), F.col("b.clicks").alias("clicks"))


def user_url_sets(clicks: DataFrame, user_col: str = "user_name", url_col: str = "url") -> DataFrame:
    """For each user, the sorted distinct non-null URLs.  Columns: ``user_name, urls``.

    Distinct ``(user, url)`` pairs are found first, so a hot user's repeated
    clicks collapse before its set is built.
    """
    pairs = clicks.select(user_col, url_col).distinct()
    return pairs.groupBy(user_col).agg(F.array_sort(F.collect_list(url_col)).alias("urls"))


def top_user_by_distinct_urls(clicks: DataFrame, user_col: str = "user_name", url_col: str = "url") -> DataFrame:
    """The user with the most distinct non-null URLs; ties go to the smaller name, null first.

    Columns: ``user_name, distinct_urls``.
    """
    per_user = (
        clicks.select(user_col, url_col)
        .distinct()
        .groupBy(user_col)
        .agg(F.count(url_col).alias("distinct_urls"))
    )
    # Greatest count first; among equals the smallest name, null before all.
    best = per_user.agg(
        F.min(
            F.struct(
                (-F.col("distinct_urls")).alias("neg"),
                F.col(user_col).isNotNull().alias("named"),
                F.col(user_col).alias("u"),
                F.col("distinct_urls").alias("n"),
            )
        ).alias("b")
    )
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.u").alias(user_col), F.col("b.n").alias("distinct_urls")
    )


def earliest_click(clicks: DataFrame) -> DataFrame:
    """The whole record with the least time; equal times go to the smaller seq."""
    best = _record(clicks).agg(F.min(F.struct("ts", "seq", "user_name", "url")).alias("b"))
    return best.where(F.col("b").isNotNull()).select("b.seq", "b.user_name", "b.url", "b.ts")


def latest_click(clicks: DataFrame) -> DataFrame:
    """The whole record with the greatest time; equal times go to the smaller seq."""
    rec = F.struct("ts", F.bitwise_not("seq").alias("rev"), "seq", "user_name", "url")
    best = _record(clicks).agg(F.max(rec).alias("b"))
    return best.where(F.col("b").isNotNull()).select("b.seq", "b.user_name", "b.url", "b.ts")


def max_click_time(clicks: DataFrame) -> DataFrame:
    """The greatest time, carried on the fields of the first click with a time."""
    best = _record(clicks).agg(
        F.min(F.struct("seq", "user_name", "url")).alias("f"), F.max("ts").alias("max_ts")
    )
    return best.where(F.col("f").isNotNull()).select("f.seq", "f.user_name", "f.url", "max_ts")


def final_word_counts(lines: DataFrame) -> DataFrame:
    """Total count of each token over all lines.  Columns: ``word, count``."""
    return tokenize_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
