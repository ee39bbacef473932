"""Command-line entry points for scheduled runs.

    python -m rentscope.cli location-kpis --input DIR --output DIR
    python -m rentscope.cli daily-and-user-kpis --input DIR --output DIR
    python -m rentscope.cli workflow --input DIR --output DIR

Each command loads its inputs with declared schemas, writes its tables as
Parquet (replacing them), and exits non-zero when any step fails.
"""

from __future__ import annotations

import argparse
import logging
import sys
import time

from pyspark.sql import SparkSession

from rentscope.operators import kpis
from rentscope.plans import workflow
from rentscope.sources import sinks, tables

log = logging.getLogger("rentscope")


def location_kpis_job(spark: SparkSession, input_dir: str, output_dir: str, fmt: str) -> None:
    rentals = tables.read_table(spark, input_dir, "rental_transactions", fmt)
    sinks.write_table(kpis.location_kpis(rentals), f"{output_dir}/location_kpis")


def daily_and_user_kpis_job(spark: SparkSession, input_dir: str, output_dir: str, fmt: str) -> None:
    inputs = tables.load_datasets(spark, input_dir, fmt)
    tables.check_readable(inputs)
    rentals = inputs["rental_transactions"]
    sinks.write_table(kpis.daily_kpis(rentals), f"{output_dir}/user_transaction_kpis")
    sinks.write_table(kpis.user_metrics(rentals), f"{output_dir}/user_metrics")


def workflow_job(spark: SparkSession, input_dir: str, output_dir: str, fmt: str) -> None:
    workflow.run_kpi_workflow(spark, input_dir, output_dir, fmt).show(truncate=False)


COMMANDS = {
    "location-kpis": location_kpis_job,
    "daily-and-user-kpis": daily_and_user_kpis_job,
    "workflow": workflow_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rentscope")
    parser.add_argument("command", choices=sorted(COMMANDS))
    parser.add_argument("--input", required=True, help="folder holding <table>.<format> inputs")
    parser.add_argument("--output", required=True, help="folder for the published tables")
    parser.add_argument("--format", default="parquet", choices=tables.SUPPORTED_FORMATS)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    started = time.monotonic()
    try:
        spark = SparkSession.builder.appName(f"rentscope-{args.command}").getOrCreate()
        COMMANDS[args.command](spark, args.input, args.output, args.format)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    log.info("%s finished in %.1f s", args.command, time.monotonic() - started)
    return 0


if __name__ == "__main__":
    sys.exit(main())
