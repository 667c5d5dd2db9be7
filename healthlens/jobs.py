"""Ready-made jobs over a folder of exported tables.

Each function takes a Spark session and the folder holding
``raw_events.parquet``, ``log_files.parquet``, ``report_requests.parquet``
and ``diag_history.parquet`` and returns the job's result as a DataFrame.
They run over whole tables with the open default range
(1900-01-01 to 2099-12-31).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlens import schemas as S
from healthlens.operators import analytics as N
from healthlens.operators import availability as AV
from healthlens.operators import blocking as B
from healthlens.operators import error_families as EF
from healthlens.operators import extract as X
from healthlens.operators import feeds as FD
from healthlens.operators import incidents as I
from healthlens.operators import summaries as A
from healthlens.operators import timeseries as W
from healthlens.operators import trends as TR
from healthlens.operators import wait_summaries as WS
from healthlens.plans import history as H
from healthlens.plans import report as R
from healthlens.plans import requests as Q
from healthlens.plans import staging as ST
from healthlens.session import checkpointed, in_small_parts, scratch_path
from healthlens.sources import events as EV
from healthlens.sources import files as FL


def raw_events(spark: SparkSession, tables: str) -> DataFrame:
    return EV.read_raw_events(spark, f"{tables}/raw_events.parquet")


def log_files(spark: SparkSession, tables: str) -> DataFrame:
    return EV.read_table(spark, f"{tables}/log_files.parquet", S.LOG_FILES)


def report_requests(spark: SparkSession, tables: str) -> DataFrame:
    return EV.read_table(spark, f"{tables}/report_requests.parquet", S.REPORT_REQUESTS)


def diag_history(spark: SparkSession, tables: str) -> DataFrame:
    return EV.read_table(spark, f"{tables}/diag_history.parquet", S.REPORT)


def _samples(spark, tables, *components):
    """Sample rows with these components, or with all four if none is named."""
    return X.sample_rows(raw_events(spark, tables), components=components or S.COMPONENTS)


# Sources and file selection


def event_scan(spark, tables):
    return EV.event_scan(raw_events(spark, tables))


def event_quarantine(spark, tables):
    """Writes the quarantined rows to a scratch folder and reads them back."""
    target = scratch_path(spark, "quarantine")
    EV.write_quarantine(raw_events(spark, tables), target)
    return EV.read_quarantine(spark, target)


def files_current(spark, tables):
    return FL.files_current(log_files(spark, tables))


def files_all(spark, tables):
    return FL.files_all(log_files(spark, tables))


def files_second_newest(spark, tables):
    return FL.files_nth(log_files(spark, tables), 2)


def files_explicit(spark, tables):
    return FL.files_explicit(log_files(spark, tables), report_requests(spark, tables))


def file_selection(spark, tables):
    return FL.file_selection(log_files(spark, tables), report_requests(spark, tables))


def unlisted_event_files(spark, tables):
    return FL.unlisted_event_files(raw_events(spark, tables), log_files(spark, tables))


# Filters and feeds


def filter_wait_info_events(spark, tables):
    return FD.filter_event_name(raw_events(spark, tables), S.HEALTH_SESSION, "wait_info")


def filter_time_range_example(spark, tables):
    """Events between 2026-10-08 00:00 and 2026-10-09 12:00 UTC."""
    scanned = FD.filter_time_range(raw_events(spark, tables), "2026-10-08T00:00:00.000Z", "2026-10-09T12:00:00.000Z")
    return scanned.select("sql_instance", "session", "file_name", "object_name", "raw_time", "event_data")


def _feed(name):
    def job(spark, tables):
        return FD.feed(raw_events(spark, tables), name)

    job.__name__ = f"feed_{name}"
    job.__doc__ = f"The {name.replace('_', ' ')} feed over the open range."
    return job


feed_diagnostics = _feed("diagnostics")
feed_scheduler_monitor = _feed("scheduler_monitor")
feed_wait_info = _feed("wait_info")
feed_wait_info_external = _feed("wait_info_external")
feed_memory_broker = _feed("memory_broker")
feed_errors = _feed("errors")
feed_replica_sync_state = _feed("replica_sync_state")
feed_availability_ddl = _feed("availability_ddl")
feed_availability_errors = _feed("availability_errors")


def stage_events(spark, tables):
    """Writes the nine feeds as a partitioned table and reads it back."""
    target = scratch_path(spark, "staged-events")
    ST.write_staged(FD.all_feeds(raw_events(spark, tables)), target)
    return ST.read_staged(spark, target)


# Extraction


def parse_diagnostics(spark, tables):
    return X.parse_diagnostics(raw_events(spark, tables))


def query_processing_metrics(spark, tables):
    return X.query_processing_metrics(_samples(spark, tables, S.QUERY_PROCESSING))


def system_metrics(spark, tables):
    return X.system_metrics(_samples(spark, tables, S.SYSTEM))


def resource_metrics(spark, tables):
    return X.resource_metrics(_samples(spark, tables, S.RESOURCE))


def io_metrics(spark, tables):
    return X.io_metrics(_samples(spark, tables, S.IO_SUBSYSTEM))


def memory_process_counters(spark, tables):
    return X.memory_process_counters(_samples(spark, tables, S.RESOURCE))


def memory_manager_counters(spark, tables):
    return X.memory_manager_counters(_samples(spark, tables, S.RESOURCE))


def memory_counters(spark, tables):
    return X.memory_counters(checkpointed(_samples(spark, tables, S.RESOURCE)))


def pending_io_requests(spark, tables):
    return X.pending_io_requests(_samples(spark, tables, S.IO_SUBSYSTEM))


def wait_details(spark, tables):
    return X.wait_details(_samples(spark, tables, S.QUERY_PROCESSING))


def cpu_requests(spark, tables):
    return X.cpu_requests(_samples(spark, tables, S.QUERY_PROCESSING))


def pending_io_xml(spark, tables):
    return X.fragment_table(_samples(spark, tables, S.IO_SUBSYSTEM), "long_pending_requests")


def top_waits_xml(spark, tables):
    return X.fragment_table(_samples(spark, tables, S.QUERY_PROCESSING), "top_waits_list")


def cpu_requests_xml(spark, tables):
    return X.fragment_table(_samples(spark, tables, S.QUERY_PROCESSING), "cpu_intensive_requests_list")


def pending_tasks_xml(spark, tables):
    return X.fragment_table(_samples(spark, tables, S.QUERY_PROCESSING), "pending_tasks_list")


def blocking_tasks_xml(spark, tables):
    return X.fragment_table(_samples(spark, tables, S.QUERY_PROCESSING), "blocked_process_report")


def blocked_process_reports(spark, tables):
    return X.blocked_process_reports(_samples(spark, tables, S.QUERY_PROCESSING))


def sample_collisions(spark, tables):
    return N.sample_collisions(X.diagnostics_components(raw_events(spark, tables)))


# Time series and summaries


def sample_intervals(spark, tables):
    return W.sample_intervals(_samples(spark, tables, S.QUERY_PROCESSING))


def sample_gaps(spark, tables):
    return W.sample_gaps(W.sample_intervals(_samples(spark, tables, S.QUERY_PROCESSING)))


def wait_sequence(spark, tables):
    return W.wait_sequence(X.wait_details(_samples(spark, tables, S.QUERY_PROCESSING)))


def wait_deltas(spark, tables):
    return W.wait_deltas(X.wait_details(_samples(spark, tables, S.QUERY_PROCESSING)))


def scheduler_events(spark, tables):
    return W.scheduler_events(raw_events(spark, tables))


def assign_scheduler_events(spark, tables):
    raw = raw_events(spark, tables)
    return W.assign_scheduler_events(W.sample_intervals(X.sample_rows(raw, components=[S.QUERY_PROCESSING])), W.scheduler_events(raw))


def scheduler_events_xml(spark, tables):
    return A.scheduler_events_xml(assign_scheduler_events(spark, tables))


def blocking_summary(spark, tables):
    return A.blocking_summary(_samples(spark, tables, S.QUERY_PROCESSING))


def wait_summary(spark, tables):
    return A.wait_summary(wait_deltas(spark, tables))


def cpu_summary(spark, tables):
    return A.cpu_summary(_samples(spark, tables, S.QUERY_PROCESSING))


def pending_io_summary(spark, tables):
    return A.pending_io_summary(_samples(spark, tables, S.IO_SUBSYSTEM))


def memory_pivot(spark, tables):
    return A.memory_pivot(_samples(spark, tables, S.RESOURCE))


# Report


def align_components(spark, tables):
    return R.align_components(_samples(spark, tables))


def attach_xml_fragments(spark, tables):
    return R.attach_xml_fragments(_samples(spark, tables))


def health_report(spark, tables):
    return R.health_report(raw_events(spark, tables))


def health_report_compact(spark, tables):
    return R.health_report_compact(raw_events(spark, tables))


def report_ordered(spark, tables):
    return R.report_ordered(health_report(spark, tables))


def current_report(spark, tables):
    """Stages the events of every server's active files, sets malformed ones
    aside, and reports from the staged table."""
    events = FL.select_events(raw_events(spark, tables), log_files(spark, tables), "current")
    staged = scratch_path(spark, "staged-current")
    ST.write_staged(FD.all_feeds(events), staged)
    EV.write_quarantine(events, scratch_path(spark, "quarantine"))
    return R.health_report(ST.read_staged(spark, staged))


def requested_reports(spark, tables):
    return Q.requested_reports(raw_events(spark, tables), log_files(spark, tables), report_requests(spark, tables))


# Analyses


def hourly_cpu_profile(spark, tables):
    return N.hourly_cpu_profile(health_report_compact(spark, tables))


def top_waits_per_server(spark, tables):
    return N.top_waits_per_server(wait_deltas(spark, tables))


def top_cpu_requests(spark, tables):
    return N.top_cpu_requests(cpu_requests(spark, tables))


def server_coverage(spark, tables):
    raw = raw_events(spark, tables)
    return N.server_coverage(
        X.diagnostics_components(raw), R.align_components(X.sample_rows(raw)), EV.event_quarantine(raw)
    )


def blocking_chains(spark, tables):
    return B.blocking_chains(_samples(spark, tables, S.QUERY_PROCESSING))


def blocking_episodes(spark, tables):
    samples = checkpointed(_samples(spark, tables, S.QUERY_PROCESSING))
    return B.blocking_episodes(B.blocking_chains(samples), W.sample_intervals(samples))


def unsynchronised_time(spark, tables):
    return AV.unsynchronised_time(raw_events(spark, tables))


def error_families(spark, tables):
    return EF.error_families(raw_events(spark, tables))


def memory_shifts(spark, tables):
    return TR.memory_shifts(memory_pivot(spark, tables))


def cpu_leading_waits(spark, tables):
    samples = checkpointed(_samples(spark, tables, S.QUERY_PROCESSING, S.SYSTEM))
    waits = in_small_parts(X.wait_details(samples), "sql_instance", "wait_type")
    return TR.cpu_leading_waits(X.system_metrics(samples), W.wait_deltas(waits))


def wait_percentiles(spark, tables):
    """Stores the summaries in a scratch folder and answers from them."""
    target = scratch_path(spark, "wait-summaries")
    WS.write_wait_summaries(raw_events(spark, tables), target)
    return WS.wait_percentiles(WS.read_wait_summaries(spark, target))


def incident_timeline(spark, tables):
    return I.incident_timeline(raw_events(spark, tables), checkpointed(_samples(spark, tables)))


def statement_waits(spark, tables):
    return I.statement_waits(raw_events(spark, tables))


def baseline_deviations(spark, tables):
    return N.baseline_deviations(health_report_compact(spark, tables), diag_history(spark, tables))


# History


def history_resume(spark, tables):
    return H.history_resume(diag_history(spark, tables), raw_events(spark, tables))


def history_key_check(spark, tables):
    return H.history_key_check(health_report_compact(spark, tables), diag_history(spark, tables))
