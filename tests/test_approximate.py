"""Approximate daily statistics stay within their stated error of exact brute-force values."""

from __future__ import annotations

import bisect
from collections import defaultdict

from mirrorline.plans import stream_health
from mirrorline.plans.common import with_ctes
from mirrorline.plans.decoding import DECODED_LENIENT_CTE, PARSED_CTE
from tests.oracle import duckdb_rows

EXACT_IDS_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(DISTINCT id) AS ids, count(*) AS records
FROM decoded GROUP BY 1
"""

LATENCIES_SQL = with_ctes(PARSED_CTE) + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       epoch_ms("timestamp") - try_cast(json_extract_string(j, '$.payload.source.ts_ms') AS BIGINT) AS latency
FROM checked
WHERE j IS NOT NULL AND json_type(j, '$.payload') = 'OBJECT'
  AND try_cast(json_extract_string(j, '$.payload.source.ts_ms') AS BIGINT) IS NOT NULL
"""


def test_distinct_ids_per_day_within_five_percent(spark, sf001):
    got = {r.day: (r.changed_ids, r.records) for r in stream_health.approx_distinct_changed_ids_per_day(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, EXACT_IDS_SQL)
    assert set(got) == {d for d, _, _ in exact}
    for day, ids, records in exact:
        approx, counted = got[day]
        assert counted == records
        assert abs(approx - ids) <= 0.05 * ids


def test_latency_quantiles_within_one_percent_of_rank(spark, sf001):
    got = stream_health.capture_latency_quantiles(spark, sf001).collect()
    _, rows = duckdb_rows(sf001, LATENCIES_SQL)
    per_day = defaultdict(list)
    for day, latency in rows:
        per_day[day].append(latency)
    assert {r.day for r in got} == set(per_day)
    for r in got:
        values = sorted(per_day[r.day])
        n = len(values)
        assert r.records == n
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            low, high = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n
            assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1, (r.day, q, v, low, high, n)
