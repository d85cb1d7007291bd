"""quillstream: Spark jobs that triage short customer-support messages.

The package ingests message exports (CSV) and message topics (JSON payloads),
normalises their timestamps, quarantines invalid rows, labels each message with
a company and a priority from configurable rule profiles, writes replay-safe
keyed tables and time-partitioned CSV archives, and reports per-company
statistics and data-quality checks.  Everything is expressed with the
DataFrame API so that Catalyst plans it and whole-stage code generation runs
it; no row-at-a-time Python runs in the hot path.
"""

__version__ = "0.1.0"
