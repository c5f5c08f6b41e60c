"""Jobs over the people and colour tables and the two numeric feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.functions import formats
from clickwave.operators import transforms
from clickwave.session import new_run_dir, use_utc
from clickwave.sources import sinks
from clickwave.sources.tables import read_table


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "people")


def adult_people_lines(people: DataFrame) -> DataFrame:
    kept = transforms.filter_min_age(people)
    return kept.select("name", "age", formats.person_record(F.col("name"), F.col("age")).alias("line"))


def adult_people(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """People aged 18 or more, each with its ``Person{...}`` line, also written as text."""
    result = adult_people_lines(_people(spark, data_dir))
    sinks.write_lines(result, out_dir or new_run_dir(spark, "adult_people"))
    return result


ADULT_PEOPLE_SQL = """
SELECT name, age,
       'Person{name=''' || coalesce(name, 'null') || ''', age=' || CAST(age AS VARCHAR) || '}' AS line
FROM people WHERE age >= 18
"""


def age_band_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with an age-band tag: adult, teenager, kid, or null for no age."""
    return transforms.tag_age_band(_people(spark, data_dir))


AGE_BAND_TAGS_SQL = """
SELECT name, age,
       CASE WHEN age >= 18 THEN 'adult' WHEN age >= 10 THEN 'teenager' WHEN age < 10 THEN 'kid' END AS tag
FROM people
"""


def minor_age_tags_lines(people: DataFrame) -> DataFrame:
    tagged = transforms.filter_exclude_tag(transforms.tag_age_band(people))
    return tagged.select(
        "name", "age", "tag", formats.detail_user_record(F.col("name"), F.col("age"), F.col("tag")).alias("line")
    )


def minor_age_tags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """People tagged kid or teenager, each with its ``DetailUser{...}`` line, also written as text."""
    result = minor_age_tags_lines(_people(spark, data_dir))
    sinks.write_lines(result, out_dir or new_run_dir(spark, "minor_age_tags"))
    return result


MINOR_AGE_TAGS_SQL = """
WITH t AS (
  SELECT name, age,
         CASE WHEN age >= 18 THEN 'adult' WHEN age >= 10 THEN 'teenager' WHEN age < 10 THEN 'kid' END AS tag
  FROM people)
SELECT name, age, tag,
       'DetailUser{name=''' || coalesce(name, 'null') || ''', age=' || CAST(age AS VARCHAR)
       || ', tag=''' || tag || '''}' AS line
FROM t WHERE tag IN ('kid', 'teenager')
"""


def colour_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """``red`` twice, ``white`` three times, every other value dropped."""
    use_utc(spark)
    return transforms.replicate_by_value(read_table(spark, data_dir, "colour_values"))


COLOUR_REPLICATION_SQL = """
SELECT value FROM colour_values, range(CASE value WHEN 'red' THEN 2 WHEN 'white' THEN 3 ELSE 0 END)
WHERE value IN ('red', 'white')
"""


def number_feed_comap(spark: SparkSession, data_dir: str) -> DataFrame:
    """An int feed and a long feed as one text stream: ``Source 1: v`` and ``Source 2: v``."""
    use_utc(spark)
    return transforms.co_map_streams(
        read_table(spark, data_dir, "int_feed"),
        read_table(spark, data_dir, "long_feed"),
        transforms.source_label("Source 1"),
        transforms.source_label("Source 2"),
    )


NUMBER_FEED_COMAP_SQL = """
SELECT 'Source 1: ' || CAST(value AS VARCHAR) AS line FROM int_feed
UNION ALL
SELECT 'Source 2: ' || CAST(value AS VARCHAR) AS line FROM long_feed
"""
