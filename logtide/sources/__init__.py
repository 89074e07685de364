"""Record sources and sinks: message logs, landed pages and text, document tables."""

from logtide.sources.records import (
    RECORD_SCHEMA,
    read_table,
    read_records,
    distinct_records,
    redelivery_counts,
)
from logtide.sources.sinks import write_records

__all__ = ["RECORD_SCHEMA", "read_table", "read_records", "distinct_records",
           "redelivery_counts", "write_records"]
