"""Fixed schemas of the warehouse and the constants of the reading model."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns every raw file header must name, in the order they are reported.
REQUIRED_COLUMNS = ["sensor_id", "sensor_type", "location", "lat", "lon", "timestamp"]

# Measures a raw file may carry, in reporting order, with the output column
# name each one gets in parsed readings.
MEASURES = ["P1", "P2", "temperature", "humidity", "pressure"]
MEASURE_COLUMNS = {"P1": "p1", "P2": "p2", "temperature": "temperature",
                   "humidity": "humidity", "pressure": "pressure"}

# Plausible ranges of each measure, both bounds inclusive.
MEASURE_BOUNDS = {
    "temperature": (-60.0, 60.0),
    "humidity": (0.0, 100.0),
    "pressure": (80000.0, 120000.0),
    "P1": (0.0, 1000.0),
    "P2": (0.0, 1000.0),
}

PARTICLE_MEASURES = ["P1", "P2"]
WEATHER_MEASURES = ["temperature", "humidity", "pressure"]

# time_id counts whole hours since this instant (UTC).
TIME_EPOCH_SECONDS = 1420070400  # 2015-01-01 00:00:00 UTC

SENSOR = T.StructType([
    T.StructField("sensor_id", T.IntegerType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("is_indoor", T.BooleanType()),
])

TIME = T.StructType([
    T.StructField("time_id", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("year", T.ShortType()),
    T.StructField("month", T.ShortType()),
    T.StructField("day_of_week", T.ShortType()),
    T.StructField("isweekend", T.BooleanType()),
])

LOCATION = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("timezone", T.StringType()),
])

TEMPERATURE = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("time_id", T.IntegerType()),
    T.StructField("sensor_id", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
])

CONCENTRATION = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("time_id", T.IntegerType()),
    T.StructField("sensor_id", T.IntegerType()),
    T.StructField("p_1", T.DoubleType()),
    T.StructField("p_2", T.DoubleType()),
])

WAREHOUSE_SCHEMAS = {
    "sensor": SENSOR,
    "time": TIME,
    "location": LOCATION,
    "temperature": TEMPERATURE,
    "concentration": CONCENTRATION,
}

# Primary keys; facts are keyed by all three dimension ids.
WAREHOUSE_KEYS = {
    "sensor": ["sensor_id"],
    "time": ["time_id"],
    "location": ["location_id"],
    "temperature": ["location_id", "time_id", "sensor_id"],
    "concentration": ["location_id", "time_id", "sensor_id"],
}

DIMENSIONS = ["sensor", "time", "location"]
FACTS = ["concentration", "temperature"]

# Order in which tables are loaded: dimensions strictly before facts.
LOAD_ORDER = DIMENSIONS + FACTS
