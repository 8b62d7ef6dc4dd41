"""DuckDB reference SQL of the jobs whose result can be stated exactly in SQL.

The statements are written from the definitions of the jobs, independently of the Spark
code, and run over the input tables registered as views under their own names.  Tests
compare each job with its statement.  Every statement lives in ``sql/<job>.sql``; the
request-log jobs share the calendar prefix in ``sql/calendar_rows.sql`` and the work-state
jobs the flag parsing in ``sql/work_state_rows.sql``.
"""

from __future__ import annotations

from importlib import resources

FLAGS = ["logins", "started", "completed", "created", "canceled", "day_state", "biweek_state"]

# Text that reads as a decimal number (the same rule as ``functions.columns.parse_flag``).
DECIMAL = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
WORK_STATE_JOBS = ["work_state_ingest", "work_state_flags", "work_state_flags_pod"]
PLAIN_JOBS = ["customer_directory_load", "dc_origin_lookup", "datacenter_label_check"]

# Jobs whose statement is the calendar prefix, a key selection and a shared body.
COMPOSED_JOBS = {
    "detail_simple": ["calendar_rows", "detail_simple_keys", "detail_body"],
    "detail_pfe": ["calendar_rows", "detail_pfe_keys", "detail_body"],
    "base_profile_simple": ["calendar_rows", "detail_simple_keys", "base_profile_body"],
    "base_profile_pfe": ["calendar_rows", "detail_pfe_keys", "base_profile_body"],
}

# Datacenter-grain statements: the instance-grain ones with ``dc`` in every key.
POD_OF = {
    "detail_simple_pod": "detail_simple",
    "detail_pfe_pod": "detail_pfe",
}

# Statements built from other statements, at each grain.
ROLLUPS = {
    "entity_scores": ("entity_scores", "instance"),
    "impact_summary": ("impact_summary", "instance"),
    "impact_summary_pod": ("impact_summary", "pod"),
    "feed_score_merge": ("feed_score_merge", "instance"),
    "anomaly_flags": ("anomaly_flags", "instance"),
    "band_deviations": ("band_deviations", "instance"),
    "request_type_impact": ("request_type_impact", "instance"),
    "cross_feed_flags": ("cross_feed_flags", "instance"),
    "datacenter_impact": ("datacenter_impact", "instance"),
    "base_profile": ("base_profile", "instance"),
}

# Jobs over the calendar rows clipped to the time of day at which each feed's log ends.
CLIPPED_JOBS = {"volume_deviation_clipped": "volume_deviation"}

UNCLIPPED_CAL = "cal AS (SELECT *, CAST(off - off % 7 AS INTEGER) AS period FROM offs WHERE off <= 57 AND off % 7 < 2),"
CLIPPED_CAL = (
    "last_bucket AS (SELECT feed, max(bucket) AS last_bucket FROM clean GROUP BY feed),\n"
    "cal AS (\n"
    "    SELECT o.*, CAST(off - off % 7 AS INTEGER) AS period FROM offs o JOIN last_bucket l USING (feed)\n"
    "    WHERE off <= 57 AND off % 7 < 2\n"
    "      AND NOT (off % 7 = 0 AND hour(o.bucket) * 60 + minute(o.bucket) > hour(l.last_bucket) * 60 + minute(l.last_bucket))\n"
    "),"
)

# Jobs whose result equals another job's statement.
SAME_AS = {
    "stream_log_buckets": "log_buckets",
    "stream_work_state_flags": "work_state_flags",
    "impact_report": "impact_summary",
    "impact_report_pod": "impact_summary_pod",
}


def _text(name: str) -> str:
    return resources.files("impactlens.plans").joinpath("sql", f"{name}.sql").read_text()


def _flag_sql(c: str) -> str:
    t = f"lower(trim({c}))"
    return (
        f"CASE WHEN {t} = 'true' THEN true WHEN {t} = 'false' THEN false "
        f"WHEN regexp_matches(trim({c}), '{DECIMAL}') THEN CAST(trim({c}) AS DOUBLE) <> 0 "
        f"ELSE false END AS {c}"
    )


def _pod(sql: str) -> str:
    """Add ``dc`` to every key of an instance-grain statement."""
    return (
        sql.replace("feed, instance, request_type", "feed, dc, instance, request_type")
        .replace("PARTITION BY feed, instance)", "PARTITION BY feed, dc, instance)")
        .replace("SELECT instance, request_type,", "SELECT dc, instance, request_type,")
    )


AS_SPELLED = "ts, instance, request_type, status"
FOLDED = "ts, instance, rtrim(lower(request_type), ' ') AS request_type, status"
