"""Travel-booking analytics on Spark.

The package turns exports of nested JSON booking documents into typed staging
rows, a ticket-grain star schema, monthly revenue and volume reports, a type-2
history of booking headers and a set of data-quality checks. Every job is a
function from DataFrames to a DataFrame (``fareline.operators``), with thin
readers and writers at the edges (``fareline.sources``, ``fareline.plans``) and
Structured Streaming variants of the feed-driven jobs (``fareline.streaming``).
``fareline.jobs`` binds each job to the tables of one data folder.
"""

from fareline.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
