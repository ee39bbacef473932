"""Writes, reruns, resumes and streams: outputs are whole and never duplicated."""

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rentscope.jobs import pipelines
from rentscope.jobs.sql import reference_sql
from rentscope.operators import landing, versions
from rentscope.plans import landing_ingest, tables as table_ops
from rentscope.sources import sinks, tables
from rentscope.sources.schemas import RENTAL_LANDING, RENTAL_TRANSACTIONS
from rentscope.streaming import jobs as streams
from tests.compare import assert_same, duck


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_unknown_format_is_rejected(spark, small_dir):
    with pytest.raises(ValueError):
        tables.load_datasets(spark, small_dir, "json")
    with pytest.raises(ValueError):
        sinks.write_table(spark.range(1), "/nonexistent", fmt="orc")


def test_missing_input_aborts_load(spark, scratch):
    with pytest.raises(Exception):
        tables.load_datasets(spark, scratch)


def test_landing_ingest_loads_no_file_twice(spark, odd_dir, scratch):
    landed = tables.landing(spark, odd_dir)
    state = f"{scratch}/ingest"
    files = [r[0] for r in landed.select("source_file").distinct().orderBy("source_file").collect()]
    half = landed.where(F.col("source_file").isin(files[: len(files) // 2]))
    assert landing_ingest.run_landing_ingest(spark, half, state) == 0
    assert landing_ingest.run_landing_ingest(spark, landed, state) == 1
    assert landing_ingest.run_landing_ingest(spark, landed, state) == -1
    curated = landing_ingest.read_curated(spark, state)
    assert_same(curated, duck(odd_dir, reference_sql("ingest_landing_batch")))
    quarantined = landing_ingest.read_quarantine(spark, state)
    assert curated.count() + quarantined.count() == landed.count()


def test_merge_into_table_is_idempotent(spark, small_dir, scratch):
    tx = tables.rentals(spark, small_dir)
    batch = landing.ingest_landing_batch(tables.landing(spark, small_dir)).select(*tx.columns)
    path = f"{scratch}/curated"
    table_ops.merge_latest(spark, path, tx, "rental_id", versions.VERSION_ORDER)
    once = table_ops.merge_latest(spark, path, batch, "rental_id", versions.VERSION_ORDER)
    once_rows = sorted_rows(once)
    twice = table_ops.merge_latest(spark, path, batch, "rental_id", versions.VERSION_ORDER)
    assert sorted_rows(twice) == once_rows
    expected = landing.upsert_rentals(tx, batch)
    assert sorted_rows(expected) == once_rows


def _files(path):
    return {str(f): f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}


def _versioned(spark, rows):
    return spark.createDataFrame(rows, "id long, value string, version long")


def test_merge_rewrites_only_ranges_that_change(spark, scratch):
    path = f"{scratch}/table"
    merge = lambda rows: table_ops.merge_latest(spark, path, _versioned(spark, rows), "id", ["version"], keys_per_range=10)
    merge([(i, "a", 1) for i in range(40)] + [(None, "no key", 9), (-3, "a", 1)])
    before = _files(path)
    assert len({f.split("key_range=")[1].split("/")[0] for f in before}) == 5
    merge([(i, "a", 1) for i in range(40)] + [(5, "older", 0)])
    assert _files(path) == before
    rows = merge([(12, "b", 2), (45, "new", 1), (33, "older", 0)]).collect()
    assert {r.id: r.value for r in rows} == {i: "a" for i in [*range(40), -3]} | {12: "b", 45: "new"}
    assert len(rows) == 42
    after = _files(path)
    kept = {f for f in before if "key_range=1/" not in f}
    assert {f: after.get(f) for f in kept} == {f: before[f] for f in kept}
    assert not any(f in after for f in set(before) - kept)


@pytest.mark.parametrize("stop_at", ["write", "copy"])
def test_merge_stopped_midway_loses_nothing(spark, scratch, monkeypatch, stop_at):
    path = f"{scratch}/table"
    merge = lambda rows: table_ops.merge_latest(spark, path, _versioned(spark, rows), "id", ["version"], keys_per_range=10)
    merge([(i, "a", 1) for i in range(30)])
    whole = table_ops._copying if stop_at == "write" else table_ops.finish_partitions
    calls = []

    def stop(*args):
        calls.append(args)
        if len(calls) == 2:  # the first call completes an earlier merge
            raise RuntimeError("stopped")
        return whole(*args)

    with monkeypatch.context() as patched:
        patched.setattr(table_ops, whole.__name__, stop)
        with pytest.raises(RuntimeError):
            merge([(5, "b", 2), (25, "b", 2)])
    rows = merge([(15, "c", 2)]).collect()
    lost = stop_at == "write"  # staged, but not yet due to be copied: that merge is to be repeated
    assert {r.id: r.value for r in rows} == {i: "a" for i in range(30)} | {15: "c"} | ({} if lost else {5: "b", 25: "b"})
    assert {r.id: r.value for r in merge([(5, "b", 2), (25, "b", 2)]).collect()} == {i: "a" for i in range(30)} | {15: "c", 5: "b", 25: "b"}


def _stream_source(spark, df, folder, chunks):
    """Write `df` in `chunks` files ordered by export time (oldest file first)."""
    os.makedirs(folder, exist_ok=True)
    ordered = df.withColumn("__chunk", F.ntile(chunks).over(Window.orderBy("ingested_at")))
    stamp = time.time() - 1000
    for i in range(1, chunks + 1):
        part = f"{folder}/../parts-{i}"
        ordered.where(F.col("__chunk") == i).drop("__chunk").coalesce(1).write.mode("overwrite").parquet(part)
        (name,) = [n for n in os.listdir(part) if n.endswith(".parquet")]
        target = f"{folder}/chunk-{i:03d}.parquet"
        os.replace(f"{part}/{name}", target)
        os.utime(target, (stamp + i, stamp + i))


def test_stream_current_rentals_equals_batch(spark, odd_dir, scratch):
    tx = tables.rentals(spark, odd_dir)
    source = f"{scratch}/source"
    _stream_source(spark, tx, source, 3)
    target, ck = f"{scratch}/current", f"{scratch}/ck"
    streams.run_current_rentals(spark, source, target, ck, max_files_per_trigger=1, ids_per_bucket=5_000)
    got = streams.read_current_rentals(spark, target)
    assert_same(got, duck(odd_dir, reference_sql("current_rentals")))


def test_stream_landing_ingest_exactly_once(spark, odd_dir, scratch):
    landed = tables.landing(spark, odd_dir)
    source = f"{scratch}/source"
    _stream_source(spark, landed, source, 3)
    curated, quarantine, ck = f"{scratch}/curated", f"{scratch}/quarantine", f"{scratch}/ck"
    streams.run_landing_ingest(spark, source, curated, quarantine, ck)
    streams.run_landing_ingest(spark, source, curated, quarantine, ck)
    got = spark.read.parquet(curated).select(*landing_ingest.CURATED_COLUMNS)
    assert_same(got, duck(odd_dir, reference_sql("ingest_landing_batch")))
    assert got.count() + spark.read.parquet(quarantine).count() == landed.count()


def test_stream_user_sessions_match_batch_gaps(spark, small_dir, scratch):
    tx = tables.rentals(spark, small_dir)
    source = f"{scratch}/source"
    _stream_source(spark, tx, source, 3)
    target, ck = f"{scratch}/sessions", f"{scratch}/ck"
    streams.run_user_sessions(spark, source, target, ck, max_files_per_trigger=1)
    got = spark.read.schema(streams.SESSION_SCHEMA).parquet(target)
    expected = duck(
        small_dir,
        """
        WITH p AS (SELECT user_id, rental_start_time AS s FROM rental_transactions
                   WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL),
        g AS (SELECT *, CASE WHEN lag(s) OVER (PARTITION BY user_id ORDER BY s) IS NULL
                         OR s >= lag(s) OVER (PARTITION BY user_id ORDER BY s) + INTERVAL 48 HOUR THEN 1 ELSE 0 END AS new
              FROM p),
        k AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY s ROWS UNBOUNDED PRECEDING) AS sid FROM g)
        SELECT user_id, min(s) AS session_start, max(s) + INTERVAL 48 HOUR AS session_end, count(*) AS pickups
        FROM k GROUP BY user_id, sid
        """,
    )
    assert_same(got, expected)


def test_streaming_schema_is_declared():
    assert [f.name for f in RENTAL_LANDING.fields][:3] == ["source_file", "line_number", "ingested_at"]
    assert RENTAL_TRANSACTIONS.fieldNames()[-1] == "ingested_at"


def test_user_history_table_merge(spark, small_dir, scratch):
    history = versions.user_history_scd2(tables.users(spark, small_dir))
    path = f"{scratch}/history"
    once = sorted_rows(table_ops.write_user_history(spark, history, path))
    twice = sorted_rows(table_ops.write_user_history(spark, history, path))
    assert once == twice == sorted_rows(history)


def test_refuses_to_replace_a_folder_it_did_not_write(spark, scratch):
    path = f"{scratch}/notes"
    os.makedirs(path)
    with open(f"{path}/readme.txt", "w") as fh:
        fh.write("kept")
    with pytest.raises(ValueError):
        sinks.write_table(spark.range(3), path)
    assert os.path.exists(f"{path}/readme.txt")
    sinks.write_table(spark.range(3), f"{scratch}/table")
    sinks.write_table(spark.range(4), f"{scratch}/table")
    assert spark.read.parquet(f"{scratch}/table").count() == 4


def test_late_pickup_bridges_two_sessions(spark, scratch):
    # Made-up pickups of one user: 0 h and 80 h land first (two sessions),
    # then a late row at 40 h arrives in a later file and joins them.
    import datetime as dt

    base = dt.datetime(2025, 3, 1)
    source = f"{scratch}/source"
    os.makedirs(source)

    def land(i, hours):
        rows = [(10 + i, 5, 1, base + dt.timedelta(hours=h), None, 1, None, None, base + dt.timedelta(days=10 + i)) for h in hours]
        part = f"{scratch}/parts-{i}"
        spark.createDataFrame(rows, RENTAL_TRANSACTIONS).coalesce(1).write.mode("overwrite").parquet(part)
        (name,) = [n for n in os.listdir(part) if n.endswith(".parquet")]
        os.replace(f"{part}/{name}", f"{source}/chunk-{i}.parquet")

    target, ck = f"{scratch}/sessions", f"{scratch}/ck"
    land(1, [0, 80])
    streams.run_user_sessions(spark, source, target, ck)
    assert spark.read.schema(streams.SESSION_SCHEMA).parquet(target).count() == 2
    land(2, [40])
    streams.run_user_sessions(spark, source, target, ck)
    rows = spark.read.schema(streams.SESSION_SCHEMA).parquet(target).collect()
    assert [(r.session_start, r.session_end, r.pickups) for r in rows] == [
        (base, base + dt.timedelta(hours=128), 3)
    ]


def test_landing_ingest_stop_before_commit_loads_nothing_twice(spark, odd_dir, scratch, monkeypatch):
    landed = tables.landing(spark, odd_dir)
    state = f"{scratch}/ingest"

    def stop(files, state_dir):
        raise RuntimeError("stopped before the batch was recorded")

    monkeypatch.setattr(landing_ingest, "record_processed", stop)
    with pytest.raises(RuntimeError):
        landing_ingest.run_landing_ingest(spark, landed, state)
    monkeypatch.undo()
    assert landing_ingest.run_landing_ingest(spark, landed, state) == 0
    assert_same(landing_ingest.read_curated(spark, state), duck(odd_dir, reference_sql("ingest_landing_batch")))


def test_streamed_older_version_never_replaces_newer(spark, scratch):
    # Made-up versions of one rental: the newer export lands first.
    import datetime as dt

    base = dt.datetime(2025, 5, 1)
    newer = [(1, 1, 1, base, base + dt.timedelta(hours=3), 1, 2, 30.0, base + dt.timedelta(days=2))]
    older = [(1, 1, 1, base, None, 1, None, None, base + dt.timedelta(hours=1))]
    target = f"{scratch}/current"
    streams.merge_current_rentals(spark, spark.createDataFrame(newer, RENTAL_TRANSACTIONS), target)
    streams.merge_current_rentals(spark, spark.createDataFrame(older, RENTAL_TRANSACTIONS), target)
    rows = streams.read_current_rentals(spark, target).collect()
    assert [(r.rental_id, r.total_amount) for r in rows] == [(1, 30.0)]


def test_stop_while_ranges_are_replaced_loses_no_rental(spark, scratch, monkeypatch):
    import datetime as dt

    base = dt.datetime(2025, 5, 1)
    rental = lambda i: spark.createDataFrame([(i, 1, 1, base, None, 1, None, None, base)], RENTAL_TRANSACTIONS)
    target = f"{scratch}/current"

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(table_ops, "ensure_replaceable", lambda spark, path: stop() if path == target else None)
        with pytest.raises(RuntimeError, match="stopped"):
            streams.merge_current_rentals(spark, rental(1), target)
    streams.merge_current_rentals(spark, rental(2), target)
    streams.merge_current_rentals(spark, rental(2_000_000), target)
    assert sorted(r.rental_id for r in streams.read_current_rentals(spark, target).collect()) == [1, 2, 2_000_000]


def test_enriched_rentals_are_replaced_not_added(spark, odd_dir):
    expected = duck(odd_dir, reference_sql("enriched_rentals"))
    for _ in range(2):
        assert_same(pipelines.enriched_rentals(spark, odd_dir), expected)
