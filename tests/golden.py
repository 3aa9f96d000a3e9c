"""A small hand-made archive day with known results.

All rows are made up for the tests: five raw files covering the hour edge,
inclusive bounds, junk values, an ignored blank column, a gap, negative
temperatures, reordered columns, a file missing a required column and a
location outside every boundary.
"""

import datetime as dt

from pyspark.sql import types as T

FILES = {
    "2023-04-08_sds011_sensor_1.csv": "\n".join([
        "sensor_id;sensor_type;location;lat;lon;timestamp;P1;extra;P2",
        "1;SDS011;10;50.11;8.68;2023-04-08T00:05:00;10;;4",
        "1;SDS011;10;50.11;8.68;2023-04-08T00:59:59;20;;6",
        "1;SDS011;10;50.11;8.68;2023-04-08T01:00:00;1000;;0",
        "1;SDS011;10;50.11;8.68;2023-04-08T01:10:00;1000.1;;5",
        "1;SDS011;10;50.11;8.68;2023-04-08T02:00:00;unavailable;;5",
        "1;SDS011;10;50.11;8.68;2023-04-08T03:30:00;8;;2",
    ]) + "\n",
    "2023-04-08_bme280_sensor_2_indoor.csv": "\r\n".join([
        "sensor_id;sensor_type;location;lat;lon;timestamp;pressure;temperature;humidity",
        "2;BME280;10;50.11;8.68;2023-04-08T00:10:00;100000;-4;80",
        "2;BME280;10;50.11;8.68;2023-04-08T00:40:00;100200;-2;90",
        "2;BME280;10;50.11;8.68;2023-04-08T01:15:00;1002;5;50",
        "2;BME280;10;50.11;8.68;2023-04-08T02:15:00;;5;50",
        "2;BME280;10;50.11;8.68;2023-04-08T04:00:00;80000;60;100",
    ]),
    "2023-04-08_dht22_sensor_3.csv": "\n".join([
        "timestamp;location;sensor_id;sensor_type;lat;lon;humidity;temperature",
        "2023-04-08 00:20:00;11;3;DHT22;51.03;6.98;60;7",
    ]) + "\n",
    "2023-04-08_sds011_sensor_4.csv": "\n".join([
        "sensor_id;sensor_type;location;lon;timestamp;P1;P2",
        "4;SDS011;10;8.68;2023-04-08T06:00:00;1;1",
    ]) + "\n",
    "2023-04-08_sds011_sensor_5.csv": "\n".join([
        "sensor_id;sensor_type;location;lat;lon;timestamp;P1;P2",
        "5;SDS011;12;0.0;0.0;2023-04-08T05:00:00;3;1",
    ]) + "\n",
}

RAW_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("content", T.StringType()),
])

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(POINT))
PLACE_SCHEMA = T.StructType([
    T.StructField("place_id", T.LongType()), T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("country_code", T.StringType()), T.StructField("zipcode", T.StringType()),
    T.StructField("rings", RINGS),
])
ZONE_SCHEMA = T.StructType([T.StructField("timezone", T.StringType()),
                            T.StructField("rings", RINGS)])


def box(lon0, lat0, lon1, lat1):
    return [(lon0, lat0), (lon1, lat0), (lon1, lat1), (lon0, lat1), (lon0, lat0)]


def raw(spark):
    rows = [(i + 1, name, "https://archive.example.net/2023/2023-04-08/" + name, 1,
             dt.datetime(2023, 4, 9, 2, 0, i), text)
            for i, (name, text) in enumerate(sorted(FILES.items()))]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def places(spark):
    return spark.createDataFrame([
        (1, "Frankfurt", "Hessen", "Germany", "de", None, [box(8.5, 50.0, 9.0, 50.5)]),
        (2, "Leverkusen", "NRW", "Germany", "de", "51373", [box(6.5, 51.0, 7.5, 51.5)]),
    ], PLACE_SCHEMA)


def zones(spark):
    return spark.createDataFrame([("Europe/Berlin", [box(5.0, 47.0, 15.0, 55.0)])], ZONE_SCHEMA)


CONCENTRATION = {(10, 72456, 1, 15.0, 5.0), (10, 72457, 1, 1000.0, 0.0), (10, 72459, 1, 8.0, 2.0)}
TEMPERATURE = {(10, 72456, 2, -3.0, 85.0, 100100.0), (10, 72460, 2, 60.0, 100.0, 80000.0),
               (11, 72456, 3, 7.0, 60.0, None)}
TIME_IDS = {72456, 72457, 72459, 72460, 72461}
DAY = (dt.datetime(2023, 4, 8, tzinfo=dt.timezone.utc), dt.datetime(2023, 4, 9, tzinfo=dt.timezone.utc))
