"""Store summaries, consumer checks and positions, compared with their reference SQL."""

from __future__ import annotations

import pytest

from rowcompare import assert_same_rows
from tidelog.plans import batching as batch_jobs
from tidelog.plans import inspect as inspect_jobs
from tidelog.plans import positions as position_jobs

CASES = [
    (inspect_jobs.partition_summary, inspect_jobs.PARTITION_SUMMARY_SQL),
    (inspect_jobs.key_locator, inspect_jobs.KEY_PLACEMENT_SQL),
    (inspect_jobs.record_metadata, inspect_jobs.AUDIT_METADATA_SQL),
    (inspect_jobs.repartition_by_key, inspect_jobs.METER_KEY_GROUPS_SQL),
    (inspect_jobs.replayed_records, inspect_jobs.REPLAYED_RECORDS_SQL),
    (position_jobs.validate_consumer_options, position_jobs.CONSUMER_CHECK_SQL),
    (position_jobs.restore_positions_from_state, position_jobs.RESTORED_POSITIONS_SQL),
    (position_jobs.resolve_start_positions, position_jobs.START_POSITIONS_SQL),
    (position_jobs.consumer_lag, position_jobs.CONSUMER_LAG_SQL),
    (position_jobs.consumer_group_balance, position_jobs.GROUP_BALANCE_SQL),
    (position_jobs.poll_bounded, position_jobs.BILLING_POLL_SQL),
    (position_jobs.poll_until_caught_up, position_jobs.CART_PAGING_SQL),
    (position_jobs.consumer_positions, position_jobs.METER_POSITIONS_AFTER_POLL_SQL),
    (batch_jobs.validate_sink_config, batch_jobs.WRITER_CHECK_SQL),
    (batch_jobs.flush_by_count, batch_jobs.ORDER_BATCHES_BY_COUNT_SQL),
    (batch_jobs.flush_by_time, batch_jobs.ORDER_BATCHES_BY_HOUR_SQL),
    (batch_jobs.flush_count_or_time, batch_jobs.METER_BATCHES_BY_COUNT_OR_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_same_rows(job(spark, folder), folder, sql)


def test_poll_refuses_bad_read_count(spark, sf001):
    with pytest.raises(ValueError):
        position_jobs.poll_bounded(spark, sf001, consumer_id="orders-zero")
    with pytest.raises(ValueError):
        position_jobs.poll_bounded(spark, sf001, consumer_id="meter-backfill")
