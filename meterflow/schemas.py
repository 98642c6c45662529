"""Fixed schemas of the stored tables and the names of the payload keys."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Payload keys the jobs read.
POWER = "active_power_w"
T1 = "total_power_import_t1_kwh"  # off-peak import register
T2 = "total_power_import_t2_kwh"  # peak import register
GAS = "total_gas_m3"
EXPORT_T1 = "total_power_export_t1_kwh"  # off-peak feed-in register
EXPORT_T2 = "total_power_export_t2_kwh"  # peak feed-in register
TARIFF_CODE = "active_tariff"

# Sensors ingested by default, in this order; the order also decides which
# sensor survives when the legacy (time, value) key collapses two readings.
DEFAULT_SENSORS = (POWER, T1, T2, GAS)

# Cumulative registers: their steps are consumption.
REGISTERS = (T1, T2, GAS)
POWER_REGISTERS = (T1, T2)
EXPORT_REGISTERS = (EXPORT_T1, EXPORT_T2)

VALUE_TYPE = DecimalType(10, 3)
DELTA_TYPE = DecimalType(11, 3)
SUM_TYPE = DecimalType(21, 3)
CONTINUOUS_TYPE = DecimalType(22, 3)

SNAPSHOT_SCHEMA = StructType(
    [
        StructField("meter_id", LongType()),
        StructField("seq", LongType()),
        StructField("polled_at", TimestampType()),
        StructField("landed_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

READINGS_SCHEMA = StructType(
    [
        StructField("meter_id", LongType()),
        StructField("seq", LongType()),
        StructField("created_at", TimestampType()),
        StructField("sensor", StringType()),
        StructField("value", VALUE_TYPE),
        StructField("day", DateType()),
    ]
)

REJECTS_SCHEMA = StructType(
    [
        StructField("meter_id", LongType()),
        StructField("seq", LongType()),
        StructField("polled_at", TimestampType()),
        StructField("sensor", StringType()),
        StructField("raw_value", StringType()),
        StructField("reason", StringType()),
        StructField("day", DateType()),
    ]
)

OUTBOX_SCHEMA = StructType(
    [
        StructField("meter_id", LongType()),
        StructField("reported_at", TimestampType()),
        StructField("channel", StringType()),
        StructField("content", StringType()),
    ]
)

METERS_SCHEMA = StructType(
    [
        StructField("meter_id", LongType()),
        StructField("site_code", StringType()),
        StructField("model", StringType()),
        StructField("tz", StringType()),
        StructField("installed_at", TimestampType()),
        StructField("has_gas", BooleanType()),
        StructField("sensors", ArrayType(StringType())),
    ]
)

READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]
OUTBOX_COLUMNS = [f.name for f in OUTBOX_SCHEMA.fields]
