"""Every job with a SQL statement of its result matches that SQL on the
sf0.01 logs, with the plain and with the bucketed (skew-safe) ordered scans."""

import pytest

from tests.oracle import diff, spark_rows, sql_rows
from tidemark.operators import sequencing as S
from tidemark.operators.sequencing import ROWS_PER_BUCKET_CONF
from tidemark.plans import ingest, logins, payments, reports, sensor_patterns as sp, sensor_sql, sensor_state as ss, shop
from tidemark.plans import sensor_windows as sw, traffic

CASES = {
    "total_level": (ss.total_level, ss.TOTAL_LEVEL_SQL),
    "running_level_sum": (ss.running_level_sum, ss.RUNNING_LEVEL_SUM_SQL),
    "running_level_max": (ss.running_level_max, ss.RUNNING_LEVEL_MAX_SQL),
    "running_level_max_record": (ss.running_level_max_record, ss.RUNNING_LEVEL_MAX_RECORD_SQL),
    "running_level_fold": (ss.running_level_fold, ss.RUNNING_LEVEL_FOLD_SQL),
    "running_level_mean": (ss.running_level_mean, ss.RUNNING_LEVEL_MEAN_SQL),
    "level_sum_changelog": (ss.level_sum_changelog, ss.LEVEL_SUM_CHANGELOG_SQL),
    "mean_level_user_aggregate": (ss.mean_level_user_aggregate, ss.MEAN_LEVEL_SQL),
    "top_two_levels": (ss.top_two_levels, ss.TOP_TWO_LEVELS_SQL),
    "jump_alerts": (ss.jump_alerts, ss.JUMP_ALERTS_SQL),
    "first_seen_level": (ss.first_seen_level, ss.FIRST_SEEN_LEVEL_SQL),
    "distinct_levels": (ss.distinct_levels, ss.DISTINCT_LEVELS_SQL),
    "level_alert_outputs": (ss.level_alert_outputs, ss.LEVEL_ALERT_OUTPUTS_SQL),
    "routed_by_control": (ss.routed_by_control, ss.ROUTED_BY_CONTROL_SQL),
    "tumbling_event_counts": (sw.tumbling_event_counts, sw.TUMBLING_EVENT_COUNTS_SQL),
    "sliding_event_counts": (sw.sliding_event_counts, sw.SLIDING_EVENT_COUNTS_SQL),
    "session_event_counts": (sw.session_event_counts, sw.SESSION_EVENT_COUNTS_SQL),
    "tumbling_arrival_counts": (sw.tumbling_arrival_counts, sw.TUMBLING_ARRIVAL_COUNTS_SQL),
    "sliding_arrival_counts": (sw.sliding_arrival_counts, sw.SLIDING_ARRIVAL_COUNTS_SQL),
    "session_arrival_counts": (sw.session_arrival_counts, sw.SESSION_ARRIVAL_COUNTS_SQL),
    "dynamic_gap_sessions": (sw.dynamic_gap_sessions, sw.DYNAMIC_GAP_SESSIONS_SQL),
    "arrival_window_sums": (sw.arrival_window_sums, sw.ARRIVAL_WINDOW_SUMS_SQL),
    "arrival_window_fold": (sw.arrival_window_fold, sw.ARRIVAL_WINDOW_FOLD_SQL),
    "global_arrival_window": (sw.global_arrival_window, sw.GLOBAL_ARRIVAL_WINDOW_SQL),
    "count_blocks": (sw.count_blocks, sw.COUNT_BLOCKS_SQL),
    "count_sliding": (sw.count_sliding, sw.COUNT_SLIDING_SQL),
    "count_sliding_full": (sw.count_sliding_full, sw.COUNT_SLIDING_FULL_SQL),
    "over_three_rows": (sw.over_three_rows, sw.OVER_THREE_ROWS_SQL),
    "over_named_pair": (sw.over_named_pair, sw.OVER_NAMED_PAIR_SQL),
    "over_two_seconds": (sw.over_two_seconds, sw.OVER_TWO_SECONDS_SQL),
    "over_cumulative": (sw.over_cumulative, sw.OVER_CUMULATIVE_SQL),
    "watermark_audit": (sw.watermark_audit, sw.WATERMARK_AUDIT_SQL),
    "late_data_windows": (sw.late_data_windows, sw.LATE_DATA_WINDOWS_SQL),
    "late_data_side_output": (sw.late_data_side_output, sw.LATE_SIDE_OUTPUT_SQL),
    "late_data_firings": (sw.late_data_firings, sw.LATE_DATA_FIRINGS_SQL),
    "event_timers": (sw.event_timers, sw.EVENT_TIMERS_SQL),
    "arrival_timers": (sw.arrival_timers, sw.ARRIVAL_TIMERS_SQL),
    "sql_tumble_sums": (sensor_sql.sql_tumble_sums, sensor_sql.SQL_TUMBLE_SUMS_SQL),
    "sql_hop_sums": (sensor_sql.sql_hop_sums, sensor_sql.SQL_HOP_SUMS_SQL),
    "sql_session_sums": (sensor_sql.sql_session_sums, sensor_sql.SQL_SESSION_SUMS_SQL),
    "id_lengths": (sensor_sql.id_lengths, sensor_sql.ID_LENGTHS_SQL),
    "id_words": (sensor_sql.id_words, sensor_sql.ID_WORDS_SQL),
    "catalog_scan": (sensor_sql.catalog_scan, sensor_sql.CATALOG_SCAN_SQL),
    "single_a": (sp.single_a, sp.SINGLE_A_SQL),
    "combined_condition": (sp.combined_condition, sp.COMBINED_CONDITION_SQL),
    "a_twice": (sp.a_twice, sp.A_TWICE_SQL),
    "a_one_to_three": (sp.a_one_to_three, sp.A_ONE_TO_THREE_SQL),
    "a_twice_or_more": (sp.a_twice_or_more, sp.A_TWICE_OR_MORE_SQL),
    "a_until_high": (sp.a_until_high, sp.A_UNTIL_HIGH_SQL),
    "a_followed_by_b": (sp.a_followed_by_b, sp.A_FOLLOWED_BY_B_SQL),
    "a_no_b_between_b": (sp.a_no_b_between_b, sp.A_FOLLOWED_BY_B_SQL),
    "a_followed_by_any_b": (sp.a_followed_by_any_b, sp.A_FOLLOWED_BY_ANY_B_SQL),
    "a_pairs_any": (sp.a_pairs_any, sp.A_PAIRS_ANY_SQL),
    "a_not_next_b": (sp.a_not_next_b, sp.A_NOT_NEXT_B_SQL),
    "greedy_a_then_level_30": (sp.greedy_a_then_level_30, sp.GREEDY_A_THEN_LEVEL_30_SQL),
    "optional_a_then_b": (sp.optional_a_then_b, sp.OPTIONAL_A_THEN_B_SQL),
    "ab_twice": (sp.ab_twice, sp.AB_TWICE_SQL),
    "word_count": (traffic.word_count, traffic.WORD_COUNT_SQL),
    "page_views": (traffic.page_views, traffic.PAGE_VIEWS_SQL),
    "unique_visitors": (traffic.unique_visitors, traffic.UNIQUE_VISITORS_SQL),
    "running_unique_visitors": (traffic.running_unique_visitors, traffic.RUNNING_UNIQUE_VISITORS_SQL),
    "page_view_fields": (traffic.page_view_fields, traffic.PAGE_VIEW_FIELDS_SQL),
    "hourly_page_views": (traffic.hourly_page_views, traffic.HOURLY_PAGE_VIEWS_SQL),
    "marketing_by_channel": (traffic.marketing_by_channel, traffic.MARKETING_BY_CHANNEL_SQL),
    "marketing_by_behavior": (traffic.marketing_by_behavior, traffic.MARKETING_BY_BEHAVIOR_SQL),
    "ad_clicks": (traffic.ad_clicks, traffic.AD_CLICKS_SQL),
    "payment_outcomes": (payments.payment_outcomes, payments.PAYMENT_OUTCOMES_SQL),
    "reconciled_orders": (payments.reconciled_orders, payments.RECONCILED_ORDERS_SQL),
    "payment_timeline": (payments.payment_timeline, payments.PAYMENT_TIMELINE_SQL),
    "login_failure_bursts": (logins.login_failure_bursts, logins.LOGIN_FAILURE_BURSTS_SQL),
    "sensor_lines_ingest": (ingest.sensor_lines_ingest, ingest.SENSOR_LINES_INGEST_SQL),
    "sensor_lines_quarantine": (ingest.sensor_lines_quarantine, ingest.SENSOR_LINES_QUARANTINE_SQL),
    "merged_readings": (ingest.merged_readings, ingest.MERGED_READINGS_SQL),
    "sensor_1_records": (ingest.sensor_1_records, ingest.SENSOR_1_RECORDS_SQL),
    "db_records": (ingest.db_records, ingest.DB_RECORDS_SQL),
    "line_topic_copy": (ingest.line_topic_copy, ingest.LINE_TOPIC_COPY_SQL),
    "replayed_readings": (ingest.replayed_readings, ingest.REPLAYED_READINGS_SQL),
    "latest_records": (ingest.latest_records, ingest.LATEST_RECORDS_SQL),
    "document_records": (ingest.document_records, ingest.DOCUMENT_RECORDS_SQL),
    "json_messages": (ingest.json_messages, ingest.JSON_MESSAGES_SQL),
    "hourly_unique_visitors_approx": (traffic.hourly_unique_visitors_approx, traffic.HOURLY_UNIQUE_VISITORS_SQL),
    "running_top_three": (ss.running_top_three, ss.RUNNING_TOP_THREE_SQL),
    "heartbeat": (sw.heartbeat, sw.HEARTBEAT_SQL),
    "arrival_window_apply": (sw.arrival_window_apply, sw.ARRIVAL_WINDOW_APPLY_SQL),
    "level_plus_one": (ss.level_plus_one, ss.LEVEL_PLUS_ONE_SQL),
    "id_pieces": (ss.id_pieces, ss.ID_PIECES_SQL),
    "even_levels": (ss.even_levels, ss.EVEN_LEVELS_SQL),
    "top_two_table_aggregate": (ss.top_two_table_aggregate, ss.TOP_TWO_LEVELS_SQL),
    "running_sum_by_process": (ss.running_sum_by_process, ss.RUNNING_LEVEL_SUM_SQL),
    "a_next_b": (sp.a_next_b, sp.A_NEXT_B_SQL),
    "a_next_b_within": (sp.a_next_b_within, sp.A_NEXT_B_WITHIN_SQL),
    "a_next_b_or_timeout": (sp.a_next_b_or_timeout, sp.A_NEXT_B_OR_TIMEOUT_SQL),
    "clean_events": (shop.clean_events, shop.CLEAN_EVENTS_SQL),
    "hot_items": (shop.hot_items, shop.HOT_ITEMS_SQL),
    "shopping_visits": (shop.shopping_visits, shop.SHOPPING_VISITS_SQL),
    "valid_ad_clicks": (reports.valid_ad_clicks, reports.VALID_AD_CLICKS_SQL),
    "install_attribution": (reports.install_attribution, reports.INSTALL_ATTRIBUTION_SQL),
    "order_settlement": (reports.order_settlement, reports.ORDER_SETTLEMENT_SQL),
    "hourly_sensor_report": (reports.hourly_sensor_report, reports.HOURLY_SENSOR_REPORT_SQL),
    "a_twice_adjacent": (sp.a_twice_adjacent, sp.A_TWICE_ADJACENT_SQL),
}

# Jobs built on ordered scans; they are also run with tiny buckets so the
# two-level path is exercised on real data.
ORDERED = [
    "running_level_sum", "running_level_max", "running_level_max_record", "running_level_fold",
    "running_level_mean", "level_sum_changelog", "jump_alerts", "session_event_counts",
    "session_arrival_counts", "dynamic_gap_sessions", "count_blocks", "count_sliding", "count_sliding_full",
    "over_three_rows", "over_named_pair", "over_two_seconds", "over_cumulative", "watermark_audit",
    "late_data_windows", "routed_by_control", "a_twice", "a_one_to_three", "a_twice_or_more", "a_until_high",
    "a_followed_by_b", "a_not_next_b", "greedy_a_then_level_30", "optional_a_then_b", "ab_twice",
    "running_unique_visitors", "payment_outcomes", "login_failure_bursts", "tumbling_event_counts",
    "a_next_b_or_timeout", "shopping_visits", "valid_ad_clicks", "install_attribution", "hourly_sensor_report",
    "a_next_b", "a_next_b_within", "a_twice_adjacent", "running_top_three", "reconciled_orders",
]


def _check(spark, data_dir, name):
    fn, sql = CASES[name]
    df = fn(spark, data_dir)
    cols, expected = sql_rows(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    extra, missing = diff(got, expected)
    assert not extra and not missing, f"{name}: extra {extra} missing {missing}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", ORDERED)
def test_matches_sql_hot_keys_split(spark, sf001, name):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "1500")
    try:
        _check(spark, sf001, name)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)


@pytest.mark.parametrize("name", ORDERED)
def test_matches_sql_every_key_split(spark, sf001, name, monkeypatch):
    # more hot keys than may be listed: every row takes the two-level path
    monkeypatch.setattr(S, "HOT_KEYS_LIMIT", 3)
    spark.conf.set(ROWS_PER_BUCKET_CONF, "200")
    try:
        _check(spark, sf001, name)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, data_root, name):
    # small copies of the logs with nulls, repeated rows and repeated keys
    import os

    _check(spark, os.path.join(data_root, "odd"), name)
