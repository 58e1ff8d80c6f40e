"""Reference SQL (DuckDB dialect) for the sketch jobs, used by the tests."""

# Usable legacy rows with their bucket and rank.
_LEGACY = r"""
WITH flagged AS (
    SELECT *, coalesce(length(bits) = 16 AND regexp_full_match(bits, '[01]+'), false) AS usable
    FROM sketch_events
), legacy AS (
    SELECT site, ('0b' || substr(bits, 1, 6))::INTEGER AS bucket,
           CASE WHEN strpos(substr(bits, 7, 10), '1') = 0 THEN 10
                ELSE strpos(substr(bits, 7, 10), '1') - 1 END AS rank
    FROM flagged WHERE usable
), regs AS (
    SELECT site, bucket, max(rank)::INTEGER AS rank FROM legacy GROUP BY site, bucket
)"""

HLL_REGISTERS_LEGACY_SQL = _LEGACY + " SELECT site, bucket, rank FROM regs"

DISTINCT_ESTIMATE_LEGACY_SQL = _LEGACY + """, merged AS (
    SELECT bucket, max(rank) AS rank FROM regs GROUP BY bucket
)
SELECT 0.783 * 4096 / (coalesce(sum(pow(2.0, -rank)), 0) + 64 - count(*)) AS estimate FROM merged"""

DISTINCT_ESTIMATE_LEGACY_BY_SITE_SQL = _LEGACY + """, sites AS (
    SELECT DISTINCT site FROM sketch_events
)
SELECT s.site, 0.783 * 4096 / (coalesce(sum(pow(2.0, -r.rank)), 0) + 64 - count(r.rank)) AS estimate
FROM sites s LEFT JOIN regs r ON s.site IS NOT DISTINCT FROM r.site
GROUP BY s.site"""

_STANDARD = r"""
WITH hashed AS (
    SELECT site, sent_at, ('0x' || substr(md5(visitor), 1, 15))::BIGINT AS h
    FROM sketch_events WHERE site IS NOT NULL AND visitor IS NOT NULL
), ranked AS (
    SELECT *, h >> 54 AS bucket,
           CASE WHEN (h & 18014398509481983) = 0 THEN 55
                ELSE 55 - length(bin(h & 18014398509481983)) END AS rank
    FROM hashed
)"""

_STANDARD_ESTIMATE = """CASE WHEN 0.709 * 4096 / (sum(pow(2.0, -rank)) + 64 - count(*)) <= 160 AND count(*) < 64
            THEN 64 * ln(64.0 / (64 - count(*)))
            ELSE 0.709 * 4096 / (sum(pow(2.0, -rank)) + 64 - count(*)) END"""

DISTINCT_ESTIMATE_STANDARD_BY_SITE_SQL = _STANDARD + """, regs AS (
    SELECT site, bucket, max(rank) AS rank FROM ranked GROUP BY site, bucket
)
SELECT site, """ + _STANDARD_ESTIMATE + """ AS estimate FROM regs GROUP BY site"""

WEEKLY_REGISTER_MERGE_SQL = _STANDARD + """, regs AS (
    SELECT site, date_trunc('week', (sent_at AT TIME ZONE 'UTC')::DATE)::DATE AS week_start, bucket,
           max(rank) AS rank
    FROM ranked GROUP BY ALL
)
SELECT site, week_start, """ + _STANDARD_ESTIMATE + """ AS estimate FROM regs GROUP BY site, week_start"""

INVALID_SKETCH_EVENTS_SQL = """
SELECT DISTINCT event_id, site, bits FROM sketch_events
WHERE NOT coalesce(length(bits) = 16 AND regexp_full_match(bits, '[01]+'), false)"""

EXACT_DISTINCT_VISITORS_BY_SITE_SQL = """
SELECT site, count(DISTINCT visitor)::BIGINT AS visitors FROM sketch_events WHERE site IS NOT NULL GROUP BY site"""

SKETCH_ACCURACY_BY_SITE_SQL = """
WITH exact AS (""" + EXACT_DISTINCT_VISITORS_BY_SITE_SQL + """),
legacy AS (""" + DISTINCT_ESTIMATE_LEGACY_BY_SITE_SQL + """),
standard AS (""" + DISTINCT_ESTIMATE_STANDARD_BY_SITE_SQL + """)
SELECT e.site, e.visitors, l.estimate AS legacy, s.estimate AS standard,
       CASE WHEN e.visitors > 0 THEN (l.estimate - e.visitors) / e.visitors END AS legacy_error,
       CASE WHEN e.visitors > 0 THEN (s.estimate - e.visitors) / e.visitors END AS standard_error
FROM exact e LEFT JOIN legacy l USING (site) LEFT JOIN standard s USING (site)"""

RUNNING_DISTINCT_SQL = DISTINCT_ESTIMATE_LEGACY_BY_SITE_SQL

VISITOR_SESSIONS_SQL = """
WITH known AS (
    SELECT DISTINCT event_id, visitor, site, sent_at FROM sketch_events WHERE visitor IS NOT NULL
), starts AS (
    SELECT *, coalesce(sent_at - lag(sent_at) OVER by_time > INTERVAL 30 MINUTE, true) AS new
    FROM known WINDOW by_time AS (PARTITION BY visitor ORDER BY sent_at, event_id)
), numbered AS (
    SELECT *, sum(new::INT) OVER (PARTITION BY visitor ORDER BY sent_at, event_id) AS session FROM starts
)
SELECT visitor, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*)::BIGINT AS events,
       count(DISTINCT site)::BIGINT AS sites
FROM numbered GROUP BY visitor, session"""

SHARED_VISITORS_EXACT_SQL = """
WITH sites AS (
    SELECT DISTINCT site FROM sketch_events WHERE site IS NOT NULL
), audiences AS (
    SELECT DISTINCT site, visitor FROM sketch_events WHERE site IS NOT NULL AND visitor IS NOT NULL
), sizes AS (
    SELECT site, count(visitor) AS n FROM sites LEFT JOIN audiences USING (site) GROUP BY site
), common AS (
    SELECT a.site AS site_a, b.site AS site_b, count(*) AS n
    FROM audiences a JOIN audiences b ON a.visitor = b.visitor AND a.site < b.site GROUP BY ALL
)
SELECT a.site AS site_a, b.site AS site_b, coalesce(c.n, 0)::DOUBLE AS shared,
       (a.n + b.n - coalesce(c.n, 0))::DOUBLE AS combined
FROM sizes a JOIN sizes b ON a.site < b.site LEFT JOIN common c ON c.site_a = a.site AND c.site_b = b.site"""
