"""Column contracts of the trip feed and its layers.

The names and types are those of the monthly trip files after lower-casing;
they fix what the bronze, silver and gold tables hold.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PARTITION_KEYS: tuple[str, ...] = ("ano", "mes")

# The 19 source columns of a trip file, lower-cased, with the types the
# lenient profiling contract casts them to.
TRIP_COLUMNS: dict[str, DataType] = {
    "vendorid": LongType(),
    "tpep_pickup_datetime": TimestampType(),
    "tpep_dropoff_datetime": TimestampType(),
    "passenger_count": DoubleType(),
    "trip_distance": DoubleType(),
    "ratecodeid": DoubleType(),
    "store_and_fwd_flag": StringType(),
    "pulocationid": LongType(),
    "dolocationid": LongType(),
    "payment_type": LongType(),
    "fare_amount": DoubleType(),
    "extra": DoubleType(),
    "mta_tax": DoubleType(),
    "tip_amount": DoubleType(),
    "tolls_amount": DoubleType(),
    "improvement_surcharge": DoubleType(),
    "total_amount": DoubleType(),
    "congestion_surcharge": DoubleType(),
    "airport_fee": DoubleType(),
}

# Columns later deliveries added, and the lineage columns every row carries.
ADDED_COLUMNS: dict[str, DataType] = {"cbd_congestion_fee": DoubleType()}
LINEAGE_COLUMNS: dict[str, DataType] = {
    "landing_id": LongType(),
    "ano": StringType(),
    "mes": StringType(),
}

# The unified trip table: the 19 contract columns, added columns, lineage.
UNIFIED_COLUMNS: dict[str, DataType] = {**TRIP_COLUMNS, **ADDED_COLUMNS, **LINEAGE_COLUMNS}

# The five business columns the silver layer keeps, in silver's order.
SILVER_BUSINESS: dict[str, DataType] = {
    "vendorid": LongType(),
    "passenger_count": DoubleType(),
    "total_amount": DoubleType(),
    "tpep_pickup_datetime": TimestampType(),
    "tpep_dropoff_datetime": TimestampType(),
}
SILVER_COLUMNS: tuple[str, ...] = (*SILVER_BUSINESS, *PARTITION_KEYS)

# The eight charge parts that should add up to total_amount.
FARE_PARTS: tuple[str, ...] = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Trip records as the meters send them, with the time each one's file arrived.
METER_SCHEMA = StructType(
    [
        StructField("received_at", TimestampType()),
        StructField("vendorid", LongType()),
        StructField("tpep_pickup_datetime", TimestampType()),
        StructField("tpep_dropoff_datetime", TimestampType()),
        StructField("pulocationid", LongType()),
        StructField("total_amount", DoubleType()),
    ]
)

MONTHLY_REVENUE_SCHEMA = StructType(
    [
        StructField("ano", StringType()),
        StructField("mes", StringType()),
        StructField("total_trips", LongType()),
        StructField("sum_total_amount", DoubleType()),
        StructField("avg_total_amount", DoubleType()),
    ]
)
HOURLY_PASSENGERS_SCHEMA = StructType(
    [
        StructField("ano", StringType()),
        StructField("mes", StringType()),
        StructField("hora", IntegerType()),
        StructField("total_trips", LongType()),
        StructField("sum_passengers", DoubleType()),
        StructField("avg_passenger_count", DoubleType()),
    ]
)


def silver_schema() -> StructType:
    return StructType(
        [StructField(n, t) for n, t in SILVER_BUSINESS.items()]
        + [StructField(k, StringType()) for k in PARTITION_KEYS]
    )


def unified_schema() -> StructType:
    return StructType([StructField(n, t) for n, t in UNIFIED_COLUMNS.items()])
