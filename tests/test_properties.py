"""Properties over generated tables: paging, dense offsets, and appends in any split."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidelog.sources.catalog import TableSpec
from tidelog.table.append import append

SPEC = TableSpec("prop", 3, "k", ("kind",), ("string",))
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def simulate_buffer(arrivals, count, interval_us):
    """Row-at-a-time statement of the flush rules for one partition.

    ``arrivals`` are (arrival microseconds, offset) in arrival order. Returns batches as
    (n_rows, first_offset, last_offset, reason).
    """
    batches, buffer = [], []
    next_tick = None

    def flush(reason):
        if buffer:
            offs = [o for _, o in buffer]
            batches.append((len(buffer), min(offs), max(offs), reason))
            buffer.clear()

    for t, o in arrivals:
        if next_tick is None:
            next_tick = (t // interval_us + 1) * interval_us
        while next_tick <= t:
            flush("time")
            next_tick += interval_us
        buffer.append((t, o))
        if len(buffer) == count:
            flush("count")
    flush("time")
    return batches


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    gaps=st.lists(st.integers(0, 25), min_size=1, max_size=40),
    count=st.integers(1, 5),
)
def test_count_or_time_batches_match_a_row_at_a_time_buffer(spark, gaps, count):
    from datetime import datetime, timedelta

    from tidelog.operators.batching import batches_by_count_or_time

    interval_ms = 10_000
    t0 = datetime(2026, 3, 2)
    seconds, rows = 0, []
    for offset, gap in enumerate(gaps):
        seconds += gap
        rows.append((0, offset, t0 + timedelta(seconds=seconds)))
    df = spark.createDataFrame(rows, "log_partition int, log_offset long, write_ts timestamp_ntz")
    got = sorted(
        (r.n_rows, r.first_offset, r.last_offset, r.reason)
        for r in batches_by_count_or_time(df, count=count, interval_ms=interval_ms).collect()
    )
    epoch = datetime(1970, 1, 1)
    arrivals = [((ts - epoch) // timedelta(microseconds=1), o) for _, o, ts in rows]
    assert got == sorted(simulate_buffer(arrivals, count, interval_ms * 1000))
