"""What shoppers buy: the way from view to purchase, and products bought by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwave.sources.behavior import parse_behavior_lines, valid_records

RECOMMENDED = 5
#: Items of a buyer that are paired in one task with all that buyer's items.
BASKET_PART = 1000


def item_funnel(lines: DataFrame) -> DataFrame:
    """How many users viewed each item, then put it in the cart, then bought it.

    Each step counts from the earliest time of the one before it: a cart before the
    user's first view, or a purchase before that cart, doesn't count.  Columns:
    ``item_id, viewers, carters, buyers, conversion``.
    """
    records = valid_records(parse_behavior_lines(lines)).select("user_id", "item_id", "behavior", "event_time")
    pair = ["item_id", "user_id"]
    done = records.where("behavior = 'pv'").groupBy(*pair).agg(F.min("event_time").alias("viewed"))
    for behavior, name, before in (("cart", "carted", "viewed"), ("buy", "bought", "carted")):
        later = records.where(F.col("behavior") == behavior).join(done.select(*pair, before), pair)
        later = later.where(F.col("event_time") >= F.col(before)).groupBy(*pair).agg(F.min("event_time").alias(name))
        done = done.join(later, pair, "left")
    counts = done.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("carted").alias("carters"), F.count("bought").alias("buyers")
    )
    return counts.withColumn("conversion", F.col("buyers") / F.col("viewers"))


def bought_together(lines: DataFrame, n: int = RECOMMENDED) -> DataFrame:
    """For every item bought, the ``n`` other items that most of its buyers bought as well.

    Baskets are paired with themselves in parts, so a buyer of very many items is
    spread over tasks.  Columns: ``item_id, rank, other_item_id, common_buyers``.
    """
    bought = valid_records(parse_behavior_lines(lines)).where("behavior = 'buy'").select("user_id", "item_id").distinct()
    parts = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("items")).where("items > 1")
    parts = parts.select("user_id", F.expr(f"(items - 1) div {BASKET_PART} + 1").alias("parts"))
    baskets = bought.join(parts, "user_id")
    one = baskets.withColumn("part", F.expr("pmod(xxhash64(item_id), parts)")).drop("parts")
    other = baskets.select(
        "user_id", F.col("item_id").alias("other_item_id"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("part")
    )
    # Each pair is counted once and then read both ways.
    pairs = one.join(other, ["user_id", "part"]).where("item_id < other_item_id")
    counts = pairs.groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("common_buyers"))
    way = lambda a, b: F.struct(F.col(a).alias("item_id"), F.col(b).alias("other_item_id"))
    ways = F.array(way("item_id", "other_item_id"), way("other_item_id", "item_id"))
    both = counts.select(F.inline(ways), "common_buyers")
    order = Window.partitionBy("item_id").orderBy(F.desc("common_buyers"), "other_item_id")
    ranked = both.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= n)
    return ranked.select("item_id", "rank", "other_item_id", "common_buyers")
