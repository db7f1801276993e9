"""Results do not depend on the session time zone."""

from collections import Counter

import pytest

from vigil.plans import dashboard, history, maintenance


@pytest.mark.parametrize("job", [history.report_history_timestamp, dashboard.event_trend, maintenance.raw_freshness,
                                 maintenance.incremental_replay_log], ids=lambda j: j.__name__)
def test_same_results_in_another_time_zone(spark, sf001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = Counter(tuple(r) for r in job(spark, sf001).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = Counter(tuple(r) for r in job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
