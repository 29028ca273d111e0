"""Order jobs: reconciliation with payment receipts, payment timeouts and a
combined payment timeline.

Event times are epoch seconds. Disorder is handled as a bounded stream
would: a row more than 20 s behind the highest event time among earlier
arrivals is dropped before matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import has_text
from tidemark.operators import joins as J
from tidemark.operators import lateness as L
from tidemark.operators import patterns as PT
from tidemark.operators import sequencing as S
from tidemark.operators import transforms as T
from tidemark.tables import load

DISORDER_S = 20
PAY_WITHIN_S = 900


def reconciled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match order events carrying a transaction to receipts of the same
    transaction, each row consumed at most once, in arrival order.

    Order rows with a blank transaction are dropped; so are blank receipts,
    which no order row could match (this only removes a possible hot key).
    """
    orders = load(spark, data_dir, "order_events").where(has_text("tx_id"))
    receipts = load(spark, data_dir, "receipts").where(has_text("tx_id"))
    m = J.match_once(
        orders, receipts, "tx_id", "seq",
        {"order_id": "order_id", "order_time": "event_time"},
        {"receipt_time": "event_time"},
    )
    return m.select("order_id", "tx_id", "order_time", "receipt_time")


RECONCILED_ORDERS_SQL = """
WITH u AS (
  SELECT tx_id, seq, 0 AS side, order_id, event_time AS order_time, CAST(NULL AS BIGINT) AS receipt_time
  FROM order_events WHERE tx_id IS NOT NULL AND trim(tx_id) <> ''
  UNION ALL
  SELECT tx_id, seq, 1, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), event_time FROM receipts WHERE trim(tx_id) <> ''),
g AS (SELECT *, CASE WHEN lag(side) OVER w IS NULL OR lag(side) OVER w <> side THEN 1 ELSE 0 END AS new
      FROM u WINDOW w AS (PARTITION BY tx_id ORDER BY seq)),
k AS (SELECT *, sum(new) OVER (PARTITION BY tx_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM g),
runs AS (SELECT tx_id, run, count(*) AS len, min(side) AS side,
                arg_min(order_id, seq) AS f_order_id, arg_min(order_time, seq) AS f_order_time,
                arg_min(receipt_time, seq) AS f_receipt_time, arg_max(order_id, seq) AS l_order_id,
                arg_max(order_time, seq) AS l_order_time, arg_max(receipt_time, seq) AS l_receipt_time
         FROM k GROUP BY tx_id, run),
p AS (SELECT *, max(CASE WHEN len >= 2 THEN run END) OVER (PARTITION BY tx_id ORDER BY run
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS j FROM runs),
m AS (SELECT * FROM p WHERE (j IS NULL AND run % 2 = 0) OR (j IS NOT NULL AND (run - j) % 2 = 1))
SELECT CASE WHEN m.side = 1 THEN q.l_order_id ELSE m.f_order_id END AS order_id, m.tx_id,
       CASE WHEN m.side = 1 THEN q.l_order_time ELSE m.f_order_time END AS order_time,
       CASE WHEN m.side = 1 THEN m.f_receipt_time ELSE q.l_receipt_time END AS receipt_time
FROM m JOIN runs q ON q.tx_id = m.tx_id AND q.run = m.run - 1
"""


def payment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order creation as 'paid' when the order's next event is a payment
    less than 15 minutes later, or 'timeout' when there is no next event or
    it comes 15 minutes or more later; any other next event gives nothing."""
    log, keys, order = load(spark, data_dir, "order_events"), ["order_id"], ["event_time", "seq"]
    ev = L.drop_behind(log, "event_time", DISORDER_S)
    is_ = lambda kind: F.col("event_type") == kind
    d = PT.next_within(ev, keys, order, is_("create"), is_("pay"), PAY_WITHIN_S, ordering=S.plan(log, keys, order))
    d = d.replace({"match": "paid"}, subset=["status"])
    return d.select(
        "order_id", F.col("seq").alias("create_seq"), "status", F.col("event_time").alias("create_time"),
        F.when(F.col("status") == "paid", F.col("next_event_time")).alias("pay_time"),
    )


def paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'paid' output of :func:`payment_outcomes`."""
    return payment_outcomes(spark, data_dir).where(F.col("status") == "paid")


def timed_out_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'timeout' output of :func:`payment_outcomes`."""
    return payment_outcomes(spark, data_dir).where(F.col("status") == "timeout")


PAYMENT_OUTCOMES_SQL = """
WITH m AS (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM order_events),
k AS (SELECT * FROM m WHERE mx IS NULL OR event_time >= mx - 20),
n AS (SELECT *, lead(seq) OVER w AS nseq, lead(event_type) OVER w AS ntype, lead(event_time) OVER w AS ntime
      FROM k WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq))
SELECT order_id, seq AS create_seq, status, event_time AS create_time,
       CASE WHEN status = 'paid' THEN ntime END AS pay_time
FROM (SELECT *, CASE WHEN ntype = 'pay' AND ntime - event_time < 900 THEN 'paid'
                     WHEN nseq IS NULL OR ntime - event_time >= 900 THEN 'timeout' END AS status
      FROM n WHERE event_type = 'create') WHERE status IS NOT NULL
"""


def payment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events and receipts, two different shapes, as one timeline."""
    orders = load(spark, data_dir, "order_events").select(
        "seq", "order_id", "tx_id", "event_time", F.col("event_type").alias("detail"))
    receipts = load(spark, data_dir, "receipts").select(
        "seq", "tx_id", "event_time", F.col("pay_channel").alias("detail"))
    u = T.union_tagged({"order": orders, "receipt": receipts}, tag="source")
    return u.select("source", "seq", "order_id", "tx_id", "event_time", "detail")


PAYMENT_TIMELINE_SQL = """
SELECT 'order' AS source, seq, order_id, tx_id, event_time, event_type AS detail FROM order_events
UNION ALL
SELECT 'receipt' AS source, seq, CAST(NULL AS BIGINT) AS order_id, tx_id, event_time, pay_channel AS detail FROM receipts
"""
