"""Event-pattern jobs over sensor readings.

Readings with a null level are removed first. Per sensor, rows are ordered
by ``(ts, seq)``, late ones included. A reading is of kind A when its
event second ``ts div 1000`` is even, else of kind B. Each match is returned
as the sensor id and ``seqs``, the arrival numbers of its rows in pattern
order, and all overlapping matches are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import patterns as PT
from tidemark.plans.sensor_state import readings_with_level
from tidemark.session import new_run_folder
from tidemark.sinks.files import stored

KEYS = ["id"]
ORDER = ["ts", "seq"]
# Bound for the open-ended patterns: last time minus first under 5 s.
WITHIN_MS = 5000


def kind_a() -> Column:
    return F.pmod(F.expr("ts DIV 1000"), F.lit(2)) == 0


def kind_b() -> Column:
    return ~kind_a()


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings_with_level(spark, data_dir)


def single_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every A reading as a match of one row."""
    return PT.single(_rows(spark, data_dir), KEYS, kind_a())


def combined_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings meeting ``(A and vc > 30) or ts mod 60000 > 2000``."""
    cond = (kind_a() & (F.col("vc") > 30)) | (F.pmod(F.col("ts"), F.lit(60000)) > 2000)
    return PT.single(_rows(spark, data_dir), KEYS, cond)


def a_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each A reading with the sensor's next A reading."""
    return PT.times(_rows(spark, data_dir), KEYS, ORDER, kind_a(), 2)


def a_one_to_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each A reading alone, with the next A, and with the next two A."""
    return PT.times_range(_rows(spark, data_dir), KEYS, ORDER, kind_a(), 1, 3)


def a_twice_or_more(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of two or more successive A readings spanning under 5 s, every
    extension returned."""
    return PT.times_or_more(_rows(spark, data_dir), KEYS, ORDER, kind_a(), 2, WITHIN_MS)


def a_until_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of successive A readings with no reading above level 40 at or between them."""
    return PT.until(_rows(spark, data_dir), KEYS, ORDER, kind_a(), F.col("vc") > 40)


def a_followed_by_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each A reading with the first later B reading."""
    return PT.first_after(_rows(spark, data_dir), KEYS, ORDER, kind_a(), kind_b())


def a_no_b_between_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """An A reading and a later B reading with no B strictly between them."""
    return PT.first_after(_rows(spark, data_dir), KEYS, ORDER, kind_a(), kind_b())


def a_followed_by_any_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each A reading with every later B reading less than 5 s after it."""
    return PT.pairs_within(_rows(spark, data_dir), KEYS, ORDER, kind_a(), kind_b(), WITHIN_MS)


def a_pairs_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of two A readings less than 5 s apart, other A
    readings between them skipped."""
    return PT.pairs_within(_rows(spark, data_dir), KEYS, ORDER, kind_a(), kind_a(), WITHIN_MS)


def a_not_next_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readings whose next reading exists and is not B."""
    return PT.next_row(_rows(spark, data_dir), KEYS, ORDER, kind_a(), kind_b(), negate=True)


def greedy_a_then_level_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """A greedy loop of one to three A readings, then the next reading at level 30."""
    return PT.greedy_loop_then(_rows(spark, data_dir), KEYS, ORDER, kind_a(), F.col("vc") == 30, 1, 3)


def optional_a_then_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """An optional loop of up to three A readings directly followed by a B reading."""
    return PT.optional_loop_then(_rows(spark, data_dir), KEYS, ORDER, kind_a(), kind_b(), 3)


def ab_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """(A directly followed by B) twice."""
    return PT.pair_repeated(_rows(spark, data_dir), KEYS, ORDER, kind_a(), kind_b(), 2)


_ORDERED = """
WITH r AS (SELECT *, (ts // 1000) % 2 = 0 AS a FROM sensor_readings WHERE vc IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS p FROM r),
ao AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS k FROM o WHERE a)
"""

SINGLE_A_SQL = _ORDERED + "SELECT id, [seq] AS seqs FROM o WHERE a"

COMBINED_CONDITION_SQL = _ORDERED + "SELECT id, [seq] AS seqs FROM o WHERE (a AND vc > 30) OR ts % 60000 > 2000"

A_TWICE_SQL = _ORDERED + "SELECT x.id, [x.seq, y.seq] AS seqs FROM ao x JOIN ao y ON x.id = y.id AND y.k = x.k + 1"

A_ONE_TO_THREE_SQL = _ORDERED + """
SELECT id, [seq] AS seqs FROM ao
UNION ALL SELECT x.id, [x.seq, y.seq] FROM ao x JOIN ao y ON x.id = y.id AND y.k = x.k + 1
UNION ALL SELECT x.id, [x.seq, y.seq, z.seq] FROM ao x JOIN ao y ON x.id = y.id AND y.k = x.k + 1
  JOIN ao z ON z.id = x.id AND z.k = x.k + 2
"""

A_UNTIL_HIGH_SQL = _ORDERED + """
, s AS (SELECT *, sum(CASE WHEN vc > 40 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY ts, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg FROM o),
l AS (SELECT *, row_number() OVER (PARTITION BY id, seg ORDER BY ts, seq) AS j FROM s WHERE a AND NOT vc > 40)
SELECT x.id, list(y.seq ORDER BY y.j) AS seqs FROM l x JOIN l y ON x.id = y.id AND x.seg = y.seg AND y.j >= x.j
  JOIN l z ON z.id = x.id AND z.seg = x.seg AND z.j >= x.j
  WHERE y.j <= z.j GROUP BY x.id, x.seq, z.seq
"""

A_FOLLOWED_BY_B_SQL = _ORDERED + """
SELECT x.id, [x.seq, (SELECT y.seq FROM o y WHERE y.id = x.id AND NOT y.a AND y.p > x.p ORDER BY y.p LIMIT 1)] AS seqs
FROM o x WHERE x.a AND EXISTS (SELECT 1 FROM o y WHERE y.id = x.id AND NOT y.a AND y.p > x.p)
"""

A_NOT_NEXT_B_SQL = _ORDERED + "SELECT x.id, [x.seq] AS seqs FROM o x JOIN o y ON x.id = y.id AND y.p = x.p + 1 WHERE x.a AND y.a"

GREEDY_A_THEN_LEVEL_30_SQL = _ORDERED + """
, e AS (SELECT x.*, c.seq AS cseq, c.a AS ca FROM ao x JOIN o c ON c.id = x.id AND c.p = x.p + 1 WHERE c.vc = 30)
SELECT e.id, [e.seq, e.cseq] AS seqs FROM e WHERE NOT e.ca
UNION ALL
SELECT e.id, [p1.seq, e.seq, e.cseq] FROM e JOIN ao p1 ON p1.id = e.id AND p1.k = e.k - 1 WHERE NOT e.ca
UNION ALL
SELECT e.id, [p2.seq, p1.seq, e.seq, e.cseq] FROM e JOIN ao p1 ON p1.id = e.id AND p1.k = e.k - 1
  JOIN ao p2 ON p2.id = e.id AND p2.k = e.k - 2
"""

OPTIONAL_A_THEN_B_SQL = _ORDERED + """
, b AS (SELECT y.id, y.seq, x.k AS k1 FROM o y LEFT JOIN ao x ON x.id = y.id AND x.p = y.p - 1 WHERE NOT y.a)
SELECT id, [seq] AS seqs FROM b
UNION ALL SELECT b.id, [a1.seq, b.seq] FROM b JOIN ao a1 ON a1.id = b.id AND a1.k = b.k1
UNION ALL SELECT b.id, [a2.seq, a1.seq, b.seq] FROM b JOIN ao a1 ON a1.id = b.id AND a1.k = b.k1
  JOIN ao a2 ON a2.id = b.id AND a2.k = b.k1 - 1
UNION ALL SELECT b.id, [a3.seq, a2.seq, a1.seq, b.seq] FROM b JOIN ao a1 ON a1.id = b.id AND a1.k = b.k1
  JOIN ao a2 ON a2.id = b.id AND a2.k = b.k1 - 1 JOIN ao a3 ON a3.id = b.id AND a3.k = b.k1 - 2
"""

AB_TWICE_SQL = _ORDERED + """
, pr AS (SELECT x.id, x.seq AS s1, y.seq AS s2, row_number() OVER (PARTITION BY x.id ORDER BY x.p) AS q
         FROM o x JOIN o y ON x.id = y.id AND y.p = x.p + 1 WHERE x.a AND NOT y.a)
SELECT u.id, [u.s1, u.s2, v.s1, v.s2] AS seqs FROM pr u JOIN pr v ON u.id = v.id AND v.q = u.q + 1
"""

A_TWICE_OR_MORE_SQL = _ORDERED + """
SELECT x.id, list(y.seq ORDER BY y.k) AS seqs FROM ao x JOIN ao y ON x.id = y.id AND y.k >= x.k
  JOIN ao z ON z.id = x.id AND z.k > x.k AND z.ts - x.ts < 5000
  WHERE y.k <= z.k GROUP BY x.id, x.seq, z.seq
"""

A_PAIRS_ANY_SQL = _ORDERED + """
SELECT x.id, [x.seq, y.seq] AS seqs FROM ao x JOIN ao y ON x.id = y.id AND y.k > x.k AND y.ts - x.ts < 5000
"""

A_FOLLOWED_BY_ANY_B_SQL = _ORDERED + """
SELECT x.id, [x.seq, y.seq] AS seqs FROM o x JOIN o y ON x.id = y.id AND y.p > x.p AND y.ts - x.ts < 5000
WHERE x.a AND NOT y.a
"""


def a_next_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """An A reading directly followed by a B reading."""
    return PT.next_row(_rows(spark, data_dir), KEYS, ORDER, kind_a(), kind_b())


def a_next_b_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """An A reading directly followed by a B reading less than 2 s later."""
    return PT.next_row(_rows(spark, data_dir), KEYS, ORDER, kind_a(), kind_b(), within=2000)


def a_next_b_or_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """An A reading directly followed by a B reading less than 2 s later, and
    the A readings that ran out of time. Matches and timeouts are written
    apart, each under its status."""
    d = PT.next_within(_rows(spark, data_dir), KEYS, ORDER, kind_a(), kind_b(), 2000)
    ids = F.when(F.col("status") == "match", F.array("seq", "next_seq")).otherwise(F.array("seq"))
    d = d.select("id", ids.alias("seqs"), "status", (F.col("ts") + 2000).alias("deadline"))
    return stored(d, new_run_folder(spark, "next-or-timeout"), "status")


A_NEXT_B_OR_TIMEOUT_SQL = """
WITH n AS (SELECT *, lead(seq) OVER w AS nseq, lead(ts) OVER w AS nts FROM sensor_readings
           WHERE vc IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, CASE WHEN nts - ts < 2000 THEN [seq, nseq] ELSE [seq] END AS seqs,
       CASE WHEN nts - ts < 2000 THEN 'match' ELSE 'timeout' END AS status, ts + 2000 AS deadline
FROM n WHERE (ts // 1000) % 2 = 0 AND (nts IS NULL OR nts - ts >= 2000 OR (nts // 1000) % 2 <> 0)
"""


def a_twice_adjacent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two A readings with no other reading between them."""
    return PT.next_row(_rows(spark, data_dir), KEYS, ORDER, kind_a(), kind_a())


A_NEXT_B_SQL = _ORDERED + "SELECT x.id, [x.seq, y.seq] AS seqs FROM o x JOIN o y ON x.id = y.id AND y.p = x.p + 1 WHERE x.a AND NOT y.a"

A_NEXT_B_WITHIN_SQL = _ORDERED + """
SELECT x.id, [x.seq, y.seq] AS seqs FROM o x JOIN o y ON x.id = y.id AND y.p = x.p + 1 WHERE x.a AND NOT y.a AND y.ts - x.ts < 2000
"""

A_TWICE_ADJACENT_SQL = _ORDERED + "SELECT x.id, [x.seq, y.seq] AS seqs FROM o x JOIN o y ON x.id = y.id AND y.p = x.p + 1 WHERE x.a AND y.a"
