"""The command-line entry points write their tables and report failure by exit code."""

from rentscope import cli


def test_location_kpis_command_writes_table(spark, small_dir, scratch):
    assert cli.main(["location-kpis", "--input", small_dir, "--output", scratch]) == 0
    assert spark.read.parquet(f"{scratch}/location_kpis").count() > 0


def test_daily_and_user_command_writes_both_tables(spark, small_dir, scratch):
    assert cli.main(["daily-and-user-kpis", "--input", small_dir, "--output", scratch]) == 0
    assert spark.read.parquet(f"{scratch}/user_transaction_kpis").count() > 0
    assert spark.read.parquet(f"{scratch}/user_metrics").count() > 0


def test_missing_input_exits_non_zero(scratch):
    assert cli.main(["location-kpis", "--input", f"{scratch}/absent", "--output", scratch]) == 1
