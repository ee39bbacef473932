"""Declared schemas of the rental inputs and of the published KPI tables.

Inputs are always read with these schemas so no job pays for (or depends on)
schema inference, and CSV and Parquet inputs bind the same way.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RENTAL_TRANSACTIONS = _schema(
    ("rental_id", LongType()),
    ("user_id", LongType()),
    ("vehicle_id", LongType()),
    ("rental_start_time", TimestampType()),
    ("rental_end_time", TimestampType()),
    ("pickup_location", LongType()),
    ("dropoff_location", LongType()),
    ("total_amount", DoubleType()),
    ("ingested_at", TimestampType()),
)

RENTAL_LANDING = _schema(
    ("source_file", StringType()),
    ("line_number", LongType()),
    ("ingested_at", TimestampType()),
    ("rental_id", StringType()),
    ("user_id", StringType()),
    ("vehicle_id", StringType()),
    ("rental_start_time", StringType()),
    ("rental_end_time", StringType()),
    ("pickup_location", StringType()),
    ("dropoff_location", StringType()),
    ("total_amount", StringType()),
)

USERS = _schema(
    ("user_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("phone_number", StringType()),
    ("driver_license_number", StringType()),
    ("driver_license_expiry", DateType()),
    ("address", StringType()),
    ("is_active", BooleanType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

VEHICLES = _schema(
    ("vehicle_id", LongType()),
    ("vehicle_type", StringType()),
    ("brand", StringType()),
    ("model", StringType()),
    ("model_year", IntegerType()),
    ("license_plate", StringType()),
    ("fuel_type", StringType()),
    ("seats", IntegerType()),
    ("daily_rate", DoubleType()),
    ("home_location", LongType()),
    ("status", StringType()),
    ("acquired_on", DateType()),
)

LOCATIONS = _schema(
    ("location_id", LongType()),
    ("location_name", StringType()),
    ("location_type", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("region", StringType()),
    ("zip_code", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("opened_on", DateType()),
)

FLEET_SNAPSHOT = _schema(
    ("vehicle_id", LongType()),
    ("location_id", LongType()),
    ("counted_at", TimestampType()),
)

# Declared input schemas by table name.
INPUT_SCHEMAS: dict[str, StructType] = {
    "rental_transactions": RENTAL_TRANSACTIONS,
    "rental_landing": RENTAL_LANDING,
    "users": USERS,
    "vehicles": VEHICLES,
    "locations": LOCATIONS,
    "fleet_snapshot": FLEET_SNAPSHOT,
}

# The columns of a curated rental row, in table order.
RENTAL_COLUMNS = [f.name for f in RENTAL_TRANSACTIONS.fields]

# Landed text fields in the order validation checks them.
LANDING_FIELDS = [
    "rental_id",
    "user_id",
    "vehicle_id",
    "rental_start_time",
    "rental_end_time",
    "pickup_location",
    "dropoff_location",
    "total_amount",
]

LOCATION_KPIS = _schema(
    ("pickup_location", LongType()),
    ("total_revenue", DoubleType()),
    ("total_transactions", LongType()),
    ("avg_transaction", DoubleType()),
    ("max_transaction", DoubleType()),
    ("min_transaction", DoubleType()),
    ("unique_vehicles", LongType()),
    ("total_revenue_by_location", DoubleType()),
    ("total_rental_duration_by_location", DoubleType()),
)

DAILY_KPIS = _schema(
    ("rental_date", StringType()),
    ("total_transactions", LongType()),
    ("total_revenue", DoubleType()),
    ("max_transaction_amount", DoubleType()),
    ("min_transaction_amount", DoubleType()),
)

USER_METRICS = _schema(
    ("user_id", LongType()),
    ("total_spent", DoubleType()),
    ("avg_rental_duration", DoubleType()),
)
