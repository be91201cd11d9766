"""Results do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F

from anemo.plans import exports, load, table_reports, topic_reports


def _snapshot(df):
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "timestamp":
            c = F.unix_micros(c)
        elif f.dataType.typeName() == "date":
            c = F.unix_date(c)
        cols.append(c.alias(f.name))
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("job", [table_reports.hourly_turbine_stats, table_reports.turbine_daily_summary,
                                 table_reports.sliding_window_power,
                                 exports.encode_readings_to_log, exports.export_readings_csv,
                                 exports.export_parquet_by_day, table_reports.hourly_power_rollup,
                                 table_reports.reading_gaps, table_reports.turbine_activity_sessions,
                                 topic_reports.reject_rate_by_hour, topic_reports.approx_distinct_turbines_per_hour,
                                 topic_reports.archive_topic_raw, topic_reports.publish_delay_report,
                                 load.load_time_range])
def test_same_result_in_another_zone(spark, small, job):
    utc = _snapshot(job(spark, small))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = _snapshot(job(spark, small))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
