"""Jobs whose purpose is to write: the batch workflow, exports, partitioned
and incremental tables, landing ingest, and the streaming jobs.

Each job writes under the session's shared work folder (see
`rentscope.session.work_dir`), in a sub-folder named after the job and the
input folder, runs, and returns what it wrote, read back. Running a job again
on the same inputs exercises its rerun path and returns the same rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.jobs import analytics
from rentscope.operators import retention, timeseries, versions
from rentscope.plans import incremental, landing_ingest, layout, workflow
from rentscope.plans.tables import write_user_history
from rentscope.session import work_dir
from rentscope.sources import sinks, tables
from rentscope.streaming import alerts, returns
from rentscope.streaming import jobs as streams


# Layout version of the state these jobs keep; a new layout starts from fresh folders.
STATE_VERSION = "3"


def _folder(spark: SparkSession, job: str, base_dir: str) -> str:
    digest = hashlib.sha1(f"{STATE_VERSION}:{base_dir.rstrip('/')}".encode()).hexdigest()[:12]
    return work_dir(spark, f"{job}/{digest}")


def user_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of user profiles, merged into a stored table and read back."""
    history = versions.user_history_scd2(tables.users(spark, base_dir))
    return write_user_history(spark, history, f"{_folder(spark, 'user_history_scd2', base_dir)}/history")


def kpi_workflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole batch run: publish, register and query the KPI tables; row counts per output."""
    return workflow.run_kpi_workflow(spark, base_dir, _folder(spark, "kpi_workflow", base_dir))


def kpi_csv_export(spark: SparkSession, base_dir: str, header: bool = True) -> DataFrame:
    """Location KPIs written as CSV (folder replaced) and read back."""
    out = f"{_folder(spark, 'kpi_csv_export', base_dir)}/location_kpis_{'header' if header else 'noheader'}"
    return workflow.export_location_kpis_csv(spark, tables.rentals(spark, base_dir), out, header=header)


def kpi_csv_export_headerless(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location KPIs written as CSV without a header line and read back."""
    return kpi_csv_export(spark, base_dir, header=False)


def partitioned_daily_kpis_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily KPIs written partitioned by day (only touched days replaced) and read back."""
    out = f"{_folder(spark, 'partitioned_daily_kpis_write', base_dir)}/daily_kpis"
    return workflow.write_daily_kpis_partitioned(spark, tables.rentals(spark, base_dir), out)


def load_datasets(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """Row and column counts of the four batch inputs, read with declared schemas."""
    loaded = tables.load_datasets(spark, base_dir, fmt)
    parts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in loaded.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incremental_daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts and revenue maintained batch by batch with durable progress."""
    state = _folder(spark, "incremental_daily_kpis", base_dir)
    incremental.update_daily_kpis(spark, tables.rentals(spark, base_dir), state)
    return incremental.read_daily_kpis(spark, state)


def ingest_landing_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines validated into curated and quarantine tables; curated rows returned."""
    state = _folder(spark, "ingest_landing_batch", base_dir)
    landing_ingest.run_landing_ingest(spark, tables.landing(spark, base_dir), state)
    return landing_ingest.read_curated(spark, state)


def upsert_landing_into_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid landed rows merged in place into the curated rentals table.

    Every run merges the rental table's rows as well, so rentals added there since
    appear. The landed batch is validated, its rejects quarantined, and each rental
    keeps its latest version. Rerunning the same batch is a no-op.
    """
    root = _folder(spark, "upsert_landing_into_rentals", base_dir)
    curated = f"{root}/rentals"
    rentals = versions.current_rentals(tables.rentals(spark, base_dir))
    return landing_ingest.merge_landing_into_rentals(spark, tables.landing(spark, base_dir), curated, f"{root}/quarantine", rentals)


def enriched_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rental table for analysts, written in full and read back."""
    rows = analytics.enriched_rental_rows(spark, base_dir)
    out = f"{_folder(spark, 'enriched_rentals', base_dir)}/rentals"
    sinks.write_table(rows, out)
    return sinks.read_back(spark, out, rows.schema)


def nightly_kpi_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines validated and merged, the KPI tables published anew, and each
    day's figures before and after.

    The merge keeps the latest version of each rental and every table is replaced
    in full, so running the same files again changes nothing.
    """
    inputs = tables.load_datasets(spark, base_dir)
    landed = tables.landing(spark, base_dir)
    tables.check_readable({**inputs, "rental_landing": landed})
    root = _folder(spark, "nightly_kpi_refresh", base_dir)
    before = versions.current_rentals(inputs["rental_transactions"])
    after = landing_ingest.merge_landing_into_rentals(spark, landed, f"{root}/rentals", f"{root}/quarantine", before)
    workflow.publish_kpi_tables(spark, after, root)
    return timeseries.daily_changes(before, after)


def stream_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming daily counts and revenue with a 30-day lateness rule."""
    root = _folder(spark, "stream_daily_revenue", base_dir)
    source, name = tables.stream_source(spark, base_dir, "rental_transactions")
    streams.run_daily_revenue(spark, source, f"{root}/daily", f"{root}/checkpoint", file_glob=name)
    return streams.read_daily_revenue(spark, f"{root}/daily")


def stream_current_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming upsert keeping one current row per rental."""
    root = _folder(spark, "stream_current_rentals", base_dir)
    source, name = tables.stream_source(spark, base_dir, "rental_transactions")
    streams.run_current_rentals(spark, source, f"{root}/current", f"{root}/checkpoint", file_glob=name)
    return streams.read_current_rentals(spark, f"{root}/current")


def stream_landing_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming landed-line validation with quarantine; curated rows returned."""
    root = _folder(spark, "stream_landing_ingest", base_dir)
    source, name = tables.stream_source(spark, base_dir, "rental_landing")
    streams.run_landing_ingest(
        spark, source, f"{root}/curated", f"{root}/quarantine", f"{root}/checkpoint", file_glob=name
    )
    return spark.read.parquet(f"{root}/curated").select(*landing_ingest.CURATED_COLUMNS)


def stream_user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming 48-hour session windows of each user's pickups."""
    root = _folder(spark, "stream_user_sessions", base_dir)
    source, name = tables.stream_source(spark, base_dir, "rental_transactions")
    streams.run_user_sessions(spark, source, f"{root}/sessions", f"{root}/checkpoint", file_glob=name)
    return spark.read.schema(streams.SESSION_SCHEMA).parquet(f"{root}/sessions")


def stream_double_booking_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming alerts for vehicles booked twice at once, with whether they still are."""
    root = _folder(spark, "stream_double_booking_alerts", base_dir)
    source, name = tables.stream_source(spark, base_dir, "rental_transactions")
    alerts.run_double_booking_alerts(spark, source, root, f"{root}/checkpoint", file_glob=name)
    return alerts.read_double_booking_alerts(spark, root)


def stream_return_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming watch over open rentals: returned, waiting, or overdue after 60 days."""
    root = _folder(spark, "stream_return_watch", base_dir)
    rentals, landing = (tables.stream_source(spark, base_dir, name) for name in ("rental_transactions", "rental_landing"))
    returns.run_return_watch(spark, rentals, landing, root, f"{root}/checkpoint")
    return returns.read_return_watch(spark, root)


def active_renters_trailing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct renters over the last 7, 30 and 90 days, for every day, from stored daily sketches."""
    path = f"{work_dir(spark, 'active_renters_trailing', fresh=True)}/summaries"
    summaries = retention.daily_renter_summaries(tables.rentals(spark, base_dir))
    summaries.write.parquet(path)
    return retention.active_renters_trailing(spark.read.schema(summaries.schema).parquet(path))


def rental_table_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rentals stored for lookups by branch or day and for joins by renter; what each file covers."""
    root = work_dir(spark, "rental_table_layout", fresh=True)
    current = versions.current_rentals(tables.rentals(spark, base_dir))
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = layout.save_by_renter(current, f"{root}/by_renter", "current_rentals_by_renter", files)
    layout.write_by_place_and_day(stored, f"{root}/by_place_and_day", files)
    return layout.file_ranges(spark, f"{root}/by_place_and_day")
