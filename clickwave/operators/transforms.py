"""Stateless row transforms: filters, tags, tokenizing, replication, routing,
reshaping and unions.  One expression serves tables and streams alike."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Age bands: adult from ADULT_AGE, teenager from TEEN_AGE, kid below.
ADULT_AGE = 18
TEEN_AGE = 10

# Colour replication rule: how many copies each exact value yields.
COLOUR_COPIES = {"red": 2, "white": 3}

# Click routing: url -> suffix appended to the user name for the label.
ROUTED_URLS = {"fav/": "", "like/": " like"}


def filter_min_age(people: DataFrame, min_age: int = ADULT_AGE, age_col: str = "age") -> DataFrame:
    """Keep people aged ``min_age`` or more; a null age is dropped."""
    return people.where(F.col(age_col) >= min_age)


def age_band(age: Column) -> Column:
    """``adult`` from 18, ``teenager`` 10-17, ``kid`` below 10, null for a null age."""
    return (
        F.when(age >= ADULT_AGE, F.lit("adult"))
        .when(age >= TEEN_AGE, F.lit("teenager"))
        .when(age < TEEN_AGE, F.lit("kid"))
    )


def tag_age_band(people: DataFrame, age_col: str = "age", tag_col: str = "tag") -> DataFrame:
    """Add the age-band tag to every row."""
    return people.withColumn(tag_col, age_band(F.col(age_col)))


def filter_exclude_tag(tagged: DataFrame, tag: str = "adult", tag_col: str = "tag") -> DataFrame:
    """Drop rows carrying ``tag`` (compared by value); a null tag is dropped too."""
    return tagged.where(F.col(tag_col) != tag)


def filter_behavior(records: DataFrame, behavior: str = "pv", col: str = "behavior") -> DataFrame:
    """Keep records whose behaviour equals ``behavior`` exactly (case and spaces matter)."""
    return records.where(F.col(col) == behavior)


def split_words(line: Column) -> Column:
    """Tokens of a line: trailing spaces dropped, then cut at every single space.

    An empty line gives one empty token; a line of spaces only gives none.
    Leading spaces and runs of spaces give empty tokens.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def tokenize_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per token: ``pos`` (0-based), ``word`` and ``n = 1``; other columns kept."""
    others = [c for c in lines.columns if c != line_col]
    return lines.select(*others, F.posexplode(split_words(F.col(line_col))).alias("pos", "word")).withColumn(
        "n", F.lit(1).cast("long")
    )


def replicate_by_value(df: DataFrame, copies: dict[str, int] | None = None, col: str = "value") -> DataFrame:
    """Each exactly matching value yields its number of copies; every other value none."""
    copies = COLOUR_COPIES if copies is None else copies
    n = F.lit(0)
    for value, k in reversed(list(copies.items())):
        n = F.when(F.col(col) == value, F.lit(k)).otherwise(n)
    kept = df.where(F.col(col).isin(list(copies)))
    return kept.select(F.explode(F.array_repeat(F.col(col), n)).alias(col))


def route_clicks(clicks: DataFrame, routes: dict[str, str] | None = None) -> DataFrame:
    """Keep clicks whose url is exactly a routed url; label = user name plus the route's suffix.

    Columns: ``seq, url, label``.  A null user gives a null label.
    """
    routes = ROUTED_URLS if routes is None else routes
    suffix = F.lit(None).cast("string")
    for url, sfx in reversed(list(routes.items())):
        suffix = F.when(F.col("url") == url, F.lit(sfx)).otherwise(suffix)
    return clicks.where(F.col("url").isin(list(routes))).select(
        "seq", "url", F.concat(F.col("user_name"), suffix).alias("label")
    )


def project_click_pairs(clicks: DataFrame) -> DataFrame:
    """Each click as a ``(user, 1)`` pair and a ``(user, {url})`` singleton set."""
    return clicks.select(
        "seq",
        "user_name",
        F.lit(1).cast("long").alias("one"),
        F.array(F.col("url")).alias("urls"),
    )


def union_streams(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Merge inputs of one schema; duplicates stay and no column is added."""
    out = first
    for other in others:
        out = out.unionByName(other)
    return out


def co_map_streams(
    first: DataFrame,
    second: DataFrame,
    map_first: Callable[[Column], Column],
    map_second: Callable[[Column], Column],
    col: str = "value",
    out: str = "line",
) -> DataFrame:
    """Map two inputs of different types to one type, each with its own function, then merge."""
    return first.select(map_first(F.col(col)).alias(out)).unionByName(
        second.select(map_second(F.col(col)).alias(out))
    )


def source_label(label: str) -> Callable[[Column], Column]:
    """A co-map function giving ``'<label>: <value>'``; a null value gives null."""
    return lambda value: F.concat(F.lit(f"{label}: "), value.cast("string"))
