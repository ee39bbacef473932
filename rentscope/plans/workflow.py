"""The batch KPI workflow and the table-writing jobs around it.

`run_kpi_workflow` is the whole daily run in one Spark application: load
the four inputs with declared schemas, publish the location, daily and user
tables as Parquet, register them for SQL, answer the three top-5 questions
with Spark SQL over the registered tables, and store each answer as a CSV
result file. Every write replaces its target, so rerunning after a stop
leaves the same outputs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import kpis
from rentscope.sources import sinks, tables
from rentscope.sources.schemas import DAILY_KPIS, LOCATION_KPIS, USER_METRICS

# Schemas of the published tables and of the stored answers.
PUBLISHED_SCHEMAS = {"location_kpis": LOCATION_KPIS, "user_transaction_kpis": DAILY_KPIS, "user_metrics": USER_METRICS}
ANSWER_SCHEMAS = {
    "top_revenue_days": "rental_date string, total_revenue double",
    "top_users_by_spend": USER_METRICS,
    "top_locations_by_max_transaction": LOCATION_KPIS,
}

# The three workflow questions, as Spark SQL over the registered tables.
TOP_K_QUERIES = {
    "top_revenue_days": """
        SELECT rental_date, total_revenue
        FROM user_transaction_kpis
        ORDER BY total_revenue DESC NULLS LAST, rental_date ASC NULLS LAST
        LIMIT {k}""",
    "top_users_by_spend": """
        SELECT * FROM user_metrics
        ORDER BY total_spent DESC NULLS LAST, user_id ASC NULLS LAST
        LIMIT {k}""",
    "top_locations_by_max_transaction": """
        SELECT * FROM location_kpis
        ORDER BY max_transaction DESC NULLS LAST, pickup_location ASC NULLS LAST
        LIMIT {k}""",
}


def publish_kpi_tables(spark: SparkSession, rentals: DataFrame, output_dir: str) -> dict[str, str]:
    """Write the three KPI tables under `output_dir/tables`; returns name -> path."""
    published = {
        "location_kpis": kpis.location_kpis(rentals),
        "user_transaction_kpis": kpis.daily_kpis(rentals),
        "user_metrics": kpis.user_metrics(rentals),
    }
    paths = {name: f"{output_dir}/tables/{name}" for name in published}
    _run_together([lambda n=n, df=df: sinks.write_table(df, paths[n]) for n, df in published.items()])
    return paths


def _run_together(actions) -> None:
    """Submit independent Spark actions from separate threads so their jobs
    share the cluster instead of queueing; any failure is raised."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        for future in [pool.submit(action) for action in actions]:
            future.result()


def answer_top_k(spark: SparkSession, output_dir: str, k: int = 5) -> dict[str, str]:
    """Run the top-k questions over the registered tables and store each answer as CSV."""
    paths = {name: f"{output_dir}/results/{name}" for name in TOP_K_QUERIES}
    answers = {name: spark.sql(sql.format(k=int(k))).coalesce(1) for name, sql in TOP_K_QUERIES.items()}
    _run_together(
        [lambda n=n: sinks.write_table(answers[n], paths[n], fmt="csv", header=True) for n in TOP_K_QUERIES]
    )
    return paths


def run_kpi_workflow(spark: SparkSession, input_dir: str, output_dir: str, fmt: str = "parquet", k: int = 5) -> DataFrame:
    """Run the whole batch and return (table_name, row_count) of its six outputs.

    Any failing step raises, failing the run; registration happens before any
    question is asked.
    """
    inputs = tables.load_datasets(spark, input_dir, fmt)
    tables.check_readable(inputs)
    table_paths = publish_kpi_tables(spark, inputs["rental_transactions"], output_dir)
    sinks.register_tables(spark, table_paths, PUBLISHED_SCHEMAS)
    result_paths = answer_top_k(spark, output_dir, k)
    # Count all six outputs in one job; the (tiny) result is materialized so the
    # returned rows do not depend on the output folders staying in place.
    parts = [
        spark.read.schema(PUBLISHED_SCHEMAS[n]).parquet(p).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for n, p in table_paths.items()
    ]
    parts += [
        spark.read.schema(ANSWER_SCHEMAS[n])
        .option("header", True)
        .csv(p)
        .agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for n, p in result_paths.items()
    ]
    counted = parts[0]
    for part in parts[1:]:
        counted = counted.unionByName(part)
    return spark.createDataFrame([tuple(r) for r in counted.collect()], "table_name string, row_count bigint")


def export_location_kpis_csv(spark: SparkSession, rentals: DataFrame, path: str, header: bool = True, fmt: str = "csv") -> DataFrame:
    """Write the location KPI table as CSV (replacing the folder) and read it back."""
    tables.check_format(fmt)
    sinks.write_table(kpis.location_kpis(rentals), path, fmt=fmt, header=header)
    return sinks.read_back(spark, path, LOCATION_KPIS, fmt=fmt, header=header)


def write_daily_kpis_partitioned(spark: SparkSession, rentals: DataFrame, path: str) -> DataFrame:
    """Write the daily KPI table partitioned by rental_date and read it back.

    Only the day partitions present in the new result are replaced; other
    days already in the folder stay as they are.
    """
    # One row per day: a single file per day partition.
    sinks.write_table(kpis.daily_kpis(rentals), path, partition_by=["rental_date"], one_file_per_partition=True)
    back = spark.read.schema(DAILY_KPIS).parquet(path)
    return back.select(*[F.col(f.name) for f in DAILY_KPIS.fields])
