"""Schemas of the event logs and a typed loader.

Schemas are fixed when a job is built, never inferred from data. Every log
carries ``seq``, its arrival number: unique, larger means later, on one clock
across all logs. Event times are epoch seconds or milliseconds as noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    # water-level sensors; ts in epoch milliseconds, pt the arrival time
    "sensor_readings": "seq bigint, id string, ts bigint, vc int, pt timestamp",
    # raw text feed 'id,ts,vc' with ts in epoch seconds
    "sensor_lines": "seq bigint, line string",
    # shop behaviour; ts in epoch seconds
    "behavior_log": "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts bigint",
    # app marketing funnel; ts in epoch milliseconds
    "marketing_events": "seq bigint, user_id bigint, behavior string, channel string, ts bigint",
    # ad clicks; ts in epoch seconds
    "ad_click_log": "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts bigint",
    # order lifecycle; event_time in epoch seconds
    "order_events": "seq bigint, order_id bigint, event_type string, tx_id string, event_time bigint",
    # payment provider receipts; event_time in epoch seconds
    "receipts": "seq bigint, tx_id string, pay_channel string, event_time bigint",
    # login attempts; event_time in epoch seconds
    "login_log": "seq bigint, user_id bigint, ip string, event_type string, event_time bigint",
    # free text, one row per line
    "text_lines": "value string",
    # control switch settings; set_at in epoch milliseconds
    "control_values": "change_id bigint, set_at bigint, value string",
}


def schema_of(name: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one log as Parquet and cast it to its declared schema.

    The casts are no-ops when the file already has the declared types, so
    column pruning and filter push-down still reach the scan.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    fields = schema_of(name).fields
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
