"""DuckDB SQL equivalents of the latency jobs."""

from plotseek.plans.inputs_sql import build_statement

_TIMINGS_WITH_PHASES = """
phased AS (
    SELECT *, if(isfinite(time_s), time_s, NULL) AS seconds, CASE
        WHEN row_number() OVER (PARTITION BY run_id, dataset ORDER BY measured_at, timing_id) > 1
            THEN 'warm'
        WHEN loaded IS NULL THEN 'unknown'
        ELSE if(loaded, 'already-warm', 'cold') END AS phase
    FROM (SELECT DISTINCT * FROM timing_log) LEFT JOIN health_checks USING (run_id, dataset))"""

LABEL_CACHE_PHASE = build_statement(
    _TIMINGS_WITH_PHASES,
    "SELECT timing_id, run_id, dataset, phase, q, rep, time_s FROM phased",
)

LATENCY_REPORT = build_statement(
    _TIMINGS_WITH_PHASES,
    """
SELECT run_id, dataset, documents, max(seconds) FILTER (phase <> 'warm') AS cold_s,
    NOT loaded AS cold_valid, count(seconds) FILTER (phase = 'warm') AS warm_n,
    avg(seconds) FILTER (phase = 'warm') AS warm_mean,
    if(warm_n = 1, 0, stddev_samp(seconds) FILTER (phase = 'warm')) AS warm_std
FROM phased WHERE documents > 0 GROUP BY run_id, dataset, documents, loaded""",
)

LATENCY_SCALING_FIT = build_statement(
    _TIMINGS_WITH_PHASES,
    """
SELECT q, count(*) AS n,
    if(count(DISTINCT documents) > 1, regr_intercept(seconds, documents / 1000), NULL)
        AS intercept_s,
    if(count(DISTINCT documents) > 1, regr_slope(seconds, documents / 1000), NULL)
        AS per_1000_books_s,
    if(count(DISTINCT documents) > 1 AND count(DISTINCT seconds) > 1,
        corr(seconds, documents) ** 2, NULL) AS r2
FROM phased WHERE phase = 'warm' AND seconds IS NOT NULL AND documents > 0 GROUP BY q""",
)
