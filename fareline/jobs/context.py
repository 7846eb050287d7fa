"""Lazily built frames shared by the jobs of one data folder.

Nothing here runs a Spark action: each property composes a logical plan, and a
job asks only for the frames it needs. Frames derived from the current
documents share the same scan-and-aggregate subplan, so Spark reuses that
shuffle when a job reads several of them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import documents, pricing, reporting, star
from fareline.session import apply_settings, checkpoint_root
from fareline.sources import tables


class BookingData:
    """The input tables of one folder and the models derived from them.

    Creating one pins the session settings the models rely on, above all the
    UTC session time zone: dates of upload times and the wall-clock times in
    the documents are read as UTC whatever the session had before.
    """

    def __init__(self, spark: SparkSession, folder: str, exports: DataFrame | None = None,
                 shared: bool | tuple[str, ...] = False):
        """``shared``: the job reads the parsed documents along several plan branches.

        Then the deduplicated documents are parsed and staged once, and their
        typed columns (without the VARIANT) are cut from the lineage with
        ``checkpoint()`` into the shared checkpoint folder; every branch reads
        them back instead of re-reading and re-parsing the raw JSON, and a lost
        executor does not force the parse to be redone. A tuple names the
        staged lists the job reads (``tickets``, ``passengers``, ``segments``);
        only those, with the header fields, are stored.
        """
        apply_settings(spark)
        self.spark = spark
        self.folder = folder
        self._exports = exports
        self.shared = shared

    # Inputs -----------------------------------------------------------------
    @cached_property
    def exports(self) -> DataFrame:
        if self._exports is not None:
            return self._exports
        return tables.read_booking_exports(self.spark, self.folder)

    @cached_property
    def rates(self) -> DataFrame:
        return pricing.exchange_rates(tables.read_fx_rates(self.spark, self.folder))

    @cached_property
    def history(self) -> DataFrame:
        return tables.read_booking_history(self.spark, self.folder)

    @cached_property
    def cancellations(self) -> DataFrame:
        return tables.read_cancellations(self.spark, self.folder)

    @cached_property
    def disruption_days(self) -> DataFrame:
        return tables.read_disruption_days(self.spark, self.folder)

    # Staging ----------------------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        return documents.current_bookings(self.exports)

    @cached_property
    def docs(self) -> DataFrame:
        docs = documents.current_documents(self.exports)
        if self.shared:
            checkpoint_root(self.spark)
            lists = documents.LISTS if self.shared is True else tuple(self.shared)
            docs = documents.staged(docs, lists).checkpoint(eager=True)
        return docs

    @cached_property
    def bookings(self) -> DataFrame:
        return documents.flatten_bookings(self.docs)

    @cached_property
    def passengers(self) -> DataFrame:
        return documents.flatten_passengers(self.docs)

    @cached_property
    def segments(self) -> DataFrame:
        return documents.flatten_segments(self.docs)

    @cached_property
    def tickets(self) -> DataFrame:
        return documents.flatten_tickets(self.docs)

    @cached_property
    def ticket_passengers(self) -> DataFrame:
        return documents.flatten_ticket_passengers(self.docs)

    @cached_property
    def ticket_segments(self) -> DataFrame:
        return documents.flatten_ticket_segments(self.docs)

    # Conformed and marts ----------------------------------------------------
    @cached_property
    def master_passengers(self) -> DataFrame:
        return star.master_passengers(self.docs)

    @cached_property
    def master_segments(self) -> DataFrame:
        return star.master_segments(self.docs)

    @cached_property
    def priced(self) -> DataFrame:
        """Priced tickets with the helper columns reports use."""
        return pricing.priced_tickets(self.docs, self.rates)

    @cached_property
    def fact(self) -> DataFrame:
        return star.ticket_fact(self.priced)

    @cached_property
    def report_tickets(self) -> DataFrame:
        return reporting.report_tickets(self.priced)

    @cached_property
    def passenger_links(self) -> DataFrame:
        return reporting.passenger_links(self.ticket_passengers)

    @cached_property
    def segment_links(self) -> DataFrame:
        return reporting.segment_links(self.ticket_segments)
