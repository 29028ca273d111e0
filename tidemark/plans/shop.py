"""Shop behaviour jobs: a clean event table, popular items, visits and
recommendations.

``behavior`` is compared exactly except in the clean load, whose purpose is to
bring its spellings together. Times are epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.times import utc_day
from tidemark.operators import windows as W
from tidemark.session import materialize, new_run_folder
from tidemark.sinks.files import stored
from tidemark.tables import load

BEHAVIORS = ["pv", "cart", "fav", "buy"]
EVENT = ["user_id", "item_id", "category_id", "behavior", "ts"]
CLEAN_SCHEMA = "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts bigint, day date"
SLIDE_S, SLIDES = 300, 12
VISIT_GAP_S = 1800
#: Views of its own that weigh as much as an item's share of all views.
POPULARITY_WEIGHT = 200.0


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "behavior_log").where("behavior = 'pv'")


def load_clean_events(log: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Add the events of ``log`` to the Parquet table at ``table``, divided by
    day, and its rows with an unknown behaviour to ``quarantine``.

    Deliveries of one event count once, the earliest being kept. Events that
    the table has are left out, so that repeating a load changes nothing.
    Returns the table.
    """
    spark = log.sparkSession
    cleaned = F.lower(F.trim("behavior"))
    known = F.coalesce(cleaned.isin(BEHAVIORS), F.lit(False))
    events = log.where(known).withColumn("behavior", cleaned).groupBy(*EVENT).agg(F.min("seq").alias("seq"))
    events = events.withColumn("day", utc_day("ts")).select("seq", *EVENT, "day")

    # only the days that this load reaches are read again
    days = log.where(known).agg(F.min(utc_day("ts")).alias("first"), F.max(utc_day("ts")).alias("last")).first()

    def add(rows: DataFrame, path: str, same: list[str], *parts: str) -> DataFrame:
        rows.limit(0).write.mode("append").partitionBy(*parts).parquet(path)  # so that there is a table to read
        old = spark.read.schema(rows.schema).parquet(path)
        old = old.where(F.col("day").between(F.lit(days["first"]), F.lit(days["last"]))) if "day" in parts else old
        equal = [rows[c].eqNullSafe(old[c]) if c in ("category_id", "behavior") else rows[c] == old[c] for c in same]
        rows.join(old, equal, "left_anti").write.mode("append").partitionBy(*parts).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    add(log.where(~known), quarantine, ["seq"])
    return add(events, table, ["day", *EVENT], "day")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behaviour log loaded into a new clean table."""
    folder = new_run_folder(spark, "behavior")
    return load_clean_events(load(spark, data_dir, "behavior_log"), f"{folder}/events", f"{folder}/quarantine")


CLEAN_EVENTS_SQL = """
SELECT min(seq) AS seq, user_id, item_id, category_id, lower(trim(behavior)) AS behavior, ts,
       CAST(make_timestamp(ts * 1000000) AS DATE) AS day
FROM behavior_log WHERE lower(trim(behavior)) IN ('pv', 'cart', 'fav', 'buy')
GROUP BY user_id, item_id, category_id, lower(trim(behavior)), ts
"""


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most viewed items of each hour, renewed every five minutes.

    Views are counted per item and five minutes first; only these counts are
    spread over the twelve windows that hold them.
    """
    slot = F.floor(F.col("ts") / SLIDE_S)
    counts = _views(spark, data_dir).groupBy(slot.alias("slot"), "item_id").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.select(F.explode(F.sequence(F.col("slot") - (SLIDES - 1), "slot")).alias("first"), "item_id", "n")
    views = spread.groupBy("first", "item_id").agg(F.sum("n").alias("views"))
    order = Window.partitionBy("first").orderBy(F.desc("views"), "item_id")
    top = views.withColumn("rank", F.row_number().over(order)).where("rank <= 5")
    at = lambda slots: F.timestamp_seconds((F.col("first") + slots) * SLIDE_S)
    return top.select(at(0).alias("window_start"), at(SLIDES).alias("window_end"), "rank", "item_id", "views")


HOT_ITEMS_SQL = """
WITH w AS (SELECT (ts // 300 - i) * 300 AS s, item_id FROM behavior_log, range(12) r(i) WHERE behavior = 'pv'),
c AS (SELECT s, item_id, count(*) AS views FROM w GROUP BY s, item_id),
k AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY views DESC, item_id) AS rank FROM c)
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3600) * 1000000) AS window_end, rank, item_id, views
FROM k WHERE rank <= 5
"""


def shopping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user, cut at pauses of over half an hour, with the number
    of items bought after a view in the same visit."""
    log = load(spark, data_dir, "behavior_log").where(F.col("behavior").isin(BEHAVIORS))
    rows = W.session_starts(log, ["user_id"], "ts", "seq", VISIT_GAP_S)
    is_ = lambda behavior: F.col("behavior") == behavior
    at = F.struct("ts", "seq")
    items = rows.groupBy("user_id", "session_start", "item_id").agg(
        F.max("ts").alias("end_ts"), *[F.count_if(is_(b)).alias(b) for b in BEHAVIORS],
        F.min(F.when(is_("pv"), at)).alias("viewed"), F.max(F.when(is_("buy"), at)).alias("bought"),
    )
    return items.groupBy("user_id", F.col("session_start").alias("start_ts")).agg(
        F.max("end_ts").alias("end_ts"), F.sum("pv").alias("views"), F.sum("cart").alias("carts"),
        F.sum("fav").alias("favs"), F.sum("buy").alias("buys"), F.count_if(F.col("bought") > F.col("viewed")).alias("viewed_then_bought"),
    )


SHOPPING_VISITS_SQL = """
WITH b AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= 1800 THEN 0 ELSE 1 END AS new FROM behavior_log
           WHERE behavior IN ('pv', 'cart', 'fav', 'buy') WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit FROM b),
v AS (SELECT *, count(CASE WHEN behavior = 'pv' THEN 1 END) OVER (PARTITION BY user_id, visit, item_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS seen FROM s)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) FILTER (behavior = 'pv') AS views,
       count(*) FILTER (behavior = 'cart') AS carts, count(*) FILTER (behavior = 'fav') AS favs,
       count(*) FILTER (behavior = 'buy') AS buys,
       count(DISTINCT item_id) FILTER (behavior = 'buy' AND seen > 0) AS viewed_then_bought
FROM v GROUP BY user_id, visit
"""


def recommend(views: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """``k`` items for each user, and how well they foretell the last view.

    An item's score is the user's own views of it plus ``POPULARITY_WEIGHT``
    times its share of all views, so that only the user's own items and the
    ``k`` most viewed ones can be among the best. Each user's last view is held
    out; users with no other view get no items. The second table has one row:
    the number of users, and the shares of them whose last view is among their
    items (``hit_rate``) and among the most viewed (``popular_hit_rate``).
    """
    last = views.groupBy("user_id").agg(F.max_by(F.struct("seq", "item_id"), F.struct("ts", "seq")).alias("last"))
    known = views.join(last.select("last.seq"), "seq", "left_anti")
    own = materialize(known.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n")))
    items = own.groupBy("item_id").agg(F.sum("n").alias("total"))
    popular = [r["item_id"] for r in items.orderBy(F.desc("total"), "item_id").limit(k).collect()]
    all_views = own.agg(F.sum("n")).first()[0] or 1
    users = own.select("user_id").distinct()
    most_viewed = F.array(*[F.lit(i) for i in popular]).cast("array<bigint>")
    offered = own.unionByName(users.select("user_id", F.explode(most_viewed).alias("item_id"), F.lit(0).cast("long").alias("n")))
    scored = offered.groupBy("user_id", "item_id").agg(F.sum("n").alias("n")).join(items, "item_id")
    scored = scored.withColumn("score", F.col("n") + F.col("total") * (POPULARITY_WEIGHT / all_views))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "item_id", "score")
    held_out = last.join(users, "user_id").select("user_id", F.col("last.item_id").alias("item_id"))
    judged = held_out.join(best.select("user_id", "item_id", F.lit(1).alias("hit")), ["user_id", "item_id"], "left")
    share_of = lambda hit: F.avg(F.coalesce(hit, F.lit(False)).cast("int"))
    popular_hit = F.array_contains(most_viewed, F.col("item_id"))
    return best, judged.agg(
        F.count(F.lit(1)).alias("users"), share_of(F.col("hit") == 1).alias("hit_rate"), share_of(popular_hit).alias("popular_hit_rate"),
    )


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten items for each user; their hit rate is written beside them."""
    folder = new_run_folder(spark, "recommendations")
    best, rates = recommend(_views(spark, data_dir))
    stored(rates, f"{folder}/hit_rates")
    return stored(best, f"{folder}/items")
