"""Text renderings of records and reports.

These reproduce the record and report texts that the click jobs print, so
existing log readers keep working.  Every function returns a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leaderboard frame line: 54 equals signs.
RULE = "=" * 54


def _text(col: Column) -> Column:
    """The value as text, the word ``null`` for null."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def format_event_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f``: the fraction with trailing zeros cut, one digit kept."""
    full = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"(\.[0-9]([0-9]*[1-9])?)0*$", "$1")


def epoch_millis_text(ts: Column) -> Column:
    return _text(F.unix_millis(ts))


def event_record(user: Column, url: Column, ts: Column) -> Column:
    """``Event{user='U', url='L', timestamp=MS}``; nulls print as ``null``."""
    return F.concat(
        F.lit("Event{user='"), _text(user),
        F.lit("', url='"), _text(url),
        F.lit("', timestamp="), epoch_millis_text(ts),
        F.lit("}"),
    )


def person_record(name: Column, age: Column) -> Column:
    """``Person{name='N', age=A}``."""
    return F.concat(F.lit("Person{name='"), _text(name), F.lit("', age="), _text(age), F.lit("}"))


def detail_user_record(name: Column, age: Column, tag: Column) -> Column:
    """``DetailUser{name='N', age=A, tag='T'}``."""
    return F.concat(
        F.lit("DetailUser{name='"), _text(name),
        F.lit("', age="), _text(age),
        F.lit(", tag='"), _text(tag),
        F.lit("'}"),
    )


def user_url_set_record(user: Column, urls: Column) -> Column:
    """``UserUrlSet{user='U', urls=[a, b]}``."""
    return F.concat(
        F.lit("UserUrlSet{user='"), _text(user),
        F.lit("', urls=["), F.coalesce(F.array_join(urls, ", "), F.lit("")),
        F.lit("]}"),
    )


def labelled_line(label: str, text: Column) -> Column:
    """``label> text``; an empty label leaves the prefix out."""
    return text if not label else F.concat(F.lit(f"{label}> "), text)


def window_summary(start: Column, end: Column, count: Column) -> Column:
    return F.concat(
        F.lit("Window Start: "), format_event_time(start),
        F.lit(" Window End: "), format_event_time(end),
        F.lit(" Unique View Count: "), _text(count),
    )


def user_activity_line(user: Column, last_ts: Column, clicks: Column) -> Column:
    return F.concat(
        F.lit("User: "), _text(user),
        F.lit(", Last Click Time: "), format_event_time(last_ts),
        F.lit(", Click Count: "), _text(clicks),
    )


def leaderboard_entry(rank: Column, key: Column, views: Column, key_label: str = "Url") -> Column:
    """One ranked entry: newline, `` No. i <label>: k View Count: v ``, newline."""
    return F.concat(
        F.lit("\n No. "), _text(rank),
        F.lit(f" {key_label}: "), _text(key),
        F.lit(" View Count: "), _text(views),
        F.lit(" \n"),
    )


def leaderboard_block(window_end: Column, entries: Column) -> Column:
    """Frame a window's entries (already joined, in rank order) with its header."""
    return F.concat(
        F.lit(RULE + "\n"),
        F.lit("Window End: "), format_event_time(window_end), F.lit("\n"),
        entries,
        F.lit(RULE + "\n"),
    )


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts two."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")
