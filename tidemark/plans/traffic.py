"""Counting jobs: word counts, page views, visitors, marketing funnel and
ad clicks.

Values are compared exactly as sent: case, spaces and Unicode forms matter,
and null forms its own group. Re-deliveries count like any other row. All
counts are grouped aggregates with partial aggregation, so a dominant key
(a crawler user, one hot ad or province) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import tokens
from tidemark.operators import aggregates as A
from tidemark.tables import load

PAGE_VIEW = "pv"


def word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of each token of ``text`` split on U+0020 only."""
    return lines.select(F.explode(tokens(text)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word across all text lines."""
    return word_counts(load(spark, data_dir, "text_lines"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""


def page_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "behavior_log").where(F.col("behavior") == PAGE_VIEW)


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of page views (behavior exactly 'pv')."""
    return page_view_rows(spark, data_dir).agg(F.count(F.lit(1)).alias("n")).select(F.lit("pv").alias("metric"), "n")


PAGE_VIEWS_SQL = "SELECT 'pv' AS metric, count(*) AS n FROM behavior_log WHERE behavior = 'pv'"


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct users with at least one page view."""
    pv = page_view_rows(spark, data_dir)
    return pv.agg(F.count_distinct("user_id").alias("n")).select(F.lit("uv").alias("metric"), "n")


UNIQUE_VISITORS_SQL = "SELECT 'uv' AS metric, count(DISTINCT user_id) AS n FROM behavior_log WHERE behavior = 'pv'"


def running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitors so far after each page view, in arrival order."""
    return A.running_distinct(page_view_rows(spark, data_dir), "seq", "user_id", "uv")


RUNNING_UNIQUE_VISITORS_SQL = """
WITH p AS (SELECT seq, user_id FROM behavior_log WHERE behavior = 'pv'),
f AS (SELECT user_id, min(seq) AS fs FROM p GROUP BY user_id)
SELECT p.seq, CAST(sum(CASE WHEN p.seq = f.fs THEN 1 ELSE 0 END) OVER (ORDER BY p.seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS uv
FROM p JOIN f USING (user_id)
"""


def page_view_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view rows projected to the fields a view needs."""
    return page_view_rows(spark, data_dir).select("seq", "user_id", "item_id", "ts")


PAGE_VIEW_FIELDS_SQL = "SELECT seq, user_id, item_id, ts FROM behavior_log WHERE behavior = 'pv'"


def hourly_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per hour of event time."""
    pv = page_view_rows(spark, data_dir).withColumn("_t", F.timestamp_seconds("ts"))
    g = pv.groupBy(F.window("_t", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")


HOURLY_PAGE_VIEWS_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start, make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       count(*) AS n FROM behavior_log WHERE behavior = 'pv' GROUP BY ts - ts % 3600
"""

# Theta sketch size: 2^14 nominal entries. A sketch is exact while it holds
# fewer distinct values than that, and its relative error beyond is about
# 1 / sqrt(2^14), under 1 %.
SKETCH_LG_ENTRIES = 14


def hourly_unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per hour of event time.

    Each hour is a theta sketch of user ids: a bounded-size summary built per
    task and merged on the reduce side, so no hour ever holds its users in
    one place. Small hours are counted exactly by the sketch itself.
    """
    pv = page_view_rows(spark, data_dir).withColumn("_t", F.timestamp_seconds("ts"))
    sketch = F.theta_sketch_agg("user_id", SKETCH_LG_ENTRIES)
    g = pv.groupBy(F.window("_t", "1 hour").alias("w")).agg(F.theta_sketch_estimate(sketch).alias("uv_approx"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col("uv_approx").cast("long").alias("uv_approx"))


HOURLY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start, make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv_approx FROM behavior_log WHERE behavior = 'pv' GROUP BY ts - ts % 3600
"""


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing events per (channel, behaviour); null channel is its own group."""
    return load(spark, data_dir, "marketing_events").groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("n"))


MARKETING_BY_CHANNEL_SQL = "SELECT channel, behavior, count(*) AS n FROM marketing_events GROUP BY channel, behavior"


def marketing_by_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing events per behaviour over all channels."""
    return load(spark, data_dir, "marketing_events").groupBy("behavior").agg(F.count(F.lit(1)).alias("n"))


MARKETING_BY_BEHAVIOR_SQL = "SELECT behavior, count(*) AS n FROM marketing_events GROUP BY behavior"


def ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad clicks per (province, ad); city is ignored."""
    return load(spark, data_dir, "ad_click_log").groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("n"))


AD_CLICKS_SQL = "SELECT province, ad_id, count(*) AS n FROM ad_click_log GROUP BY province, ad_id"
