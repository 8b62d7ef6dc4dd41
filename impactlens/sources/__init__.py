"""Readers and validators for the inputs of an impact run."""
from impactlens.sources.request_logs import (
    FEED_TABLES,
    REQUEST_LOG_SCHEMA,
    TableFolder,
    clean_requests,
    quarantine_requests,
    read_request_log,
    validate_request_log,
)

__all__ = [
    "FEED_TABLES",
    "REQUEST_LOG_SCHEMA",
    "TableFolder",
    "clean_requests",
    "quarantine_requests",
    "read_request_log",
    "validate_request_log",
]
