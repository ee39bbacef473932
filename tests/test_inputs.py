"""Inputs in other layouts: CSV headers, tables as folders, missing and unreadable ones."""

import pytest
from pyspark.sql import functions as F

from rentscope.jobs import pipelines
from rentscope.operators.landing import validate_schema
from rentscope.plans import landing_ingest, workflow
from rentscope.sources import tables
from tests.compare import assert_same


def test_csv_binds_by_name_and_reads_utc(spark, scratch):
    names = "total_amount,rental_start_time,user_id,rental_id,vehicle_id,rental_end_time,pickup_location,dropoff_location,ingested_at"
    rows = ["9.5,2025-03-09 10:30:00.123456,7,1,3,junk,4,5,2025-03-09 11:00:00", ",2025-03-09 23:59:59,8,2,,,,,2025-03-10 00:00:00"]
    with open(f"{scratch}/rental_transactions.csv", "w") as file:
        file.write("\n".join([names, *rows]))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = tables.rentals(spark, scratch, "csv").select("rental_id", "user_id", F.unix_micros("rental_start_time"), "rental_end_time", "total_amount")
        assert sorted(map(tuple, got.collect())) == [(1, 7, 1741516200123456, None, 9.5), (2, 8, 1741564799000000, None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("job", ["stream_daily_revenue", "stream_current_rentals", "stream_landing_ingest", "stream_user_sessions"])
def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch, job):
    for name in ("rental_transactions", "rental_landing"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    expected = getattr(pipelines, job)(spark, small_dir).toPandas()
    assert len(expected)
    assert_same(getattr(pipelines, job)(spark, scratch), expected, rel=1e-9)


def test_rentals_added_later_appear_after_the_merge(spark, small_dir, scratch):
    rentals = tables.rentals(spark, small_dir)
    rentals.where("rental_id % 2 = 0").write.parquet(f"{scratch}/rental_transactions.parquet")
    tables.landing(spark, small_dir).limit(0).write.parquet(f"{scratch}/rental_landing.parquet")
    count = lambda df: df.select("rental_id").distinct().count()
    before = count(pipelines.upsert_landing_into_rentals(spark, scratch))
    rentals.where("rental_id % 2 = 1").write.mode("append").parquet(f"{scratch}/rental_transactions.parquet")
    after = count(pipelines.upsert_landing_into_rentals(spark, scratch))
    assert before < after == count(rentals.where("rental_id IS NOT NULL"))


def test_ingest_of_an_empty_landing(spark, small_dir, scratch):
    landing_ingest.run_landing_ingest(spark, tables.landing(spark, small_dir).limit(0), scratch)
    assert landing_ingest.read_curated(spark, scratch).count() == 0
    assert landing_ingest.read_quarantine(spark, scratch).count() == 0


def test_schema_check_sees_absent_and_retyped_columns(spark, small_dir):
    landed = tables.landing(spark, small_dir).drop("user_id").withColumn("rental_id", F.lit(5))
    types = {r["column_name"]: r["actual_type"] for r in validate_schema(landed).collect()}
    assert types["user_id"] is None and types["rental_id"] == "int" and types["vehicle_id"] == "string"


def test_unreadable_input_fails_the_workflow(spark, small_dir, scratch):
    for name in ("rental_transactions", "users", "vehicles"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    with open(f"{scratch}/locations.parquet", "w") as junk:
        junk.write("not a table")
    with pytest.raises(Exception):
        workflow.run_kpi_workflow(spark, scratch, f"{scratch}/out")
