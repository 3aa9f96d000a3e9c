"""From landed file text to validated, typed, cleaned and hourly-averaged readings.

Every step here is a narrow, per-file transformation (no shuffle) except the
hourly average, whose grouping key starts with the file name: all lines of a
file sit in one input partition, so the map-side partial aggregation already
produces final rows and the shuffle only moves hourly rows.

Raw files differ in column set and order, so columns are bound by header name:
the header is split once per file, the position of each wanted column is
looked up once per file, and every data line is split at ';' and indexed by
those positions.  Files are never read through a CSV reader with a single
header, which would bind other files' columns by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstar.functions.parsing import parse_double, parse_int, parse_timestamp
from airstar.functions.timekeys import hour_start, time_id
from airstar.schemas import (MEASURE_BOUNDS, MEASURE_COLUMNS, MEASURES, PARTICLE_MEASURES,
                             REQUIRED_COLUMNS, WEATHER_MEASURES)

# Line break: LF with one optional CR before it; a CR ending the text is a
# line end as well, so every line loses exactly one trailing CR.
LINE_BREAK = r"\r?\n|\r\z"

READING_COLUMNS = ["file_name", "line_no", "sensor_id", "sensor_type", "location_id",
                   "lat", "lon", "timestamp", "measures", "p1", "p2", "temperature",
                   "humidity", "pressure"]

MEASURE_OUTPUTS = [MEASURE_COLUMNS[m] for m in MEASURES]


# The header is the first line that is not empty once one trailing CR is
# removed; this anchored pattern finds it without splitting the whole text.
HEADER_PATTERN = r"^(?:\r?\n)*([^\n]*?)\r?(?:\n|\z)"


def _lines(content: Column) -> Column:
    """Non-empty lines of a file, each without one trailing CR.

    Only a text that holds a CR is searched for the pattern; splitting at a single
    character takes about a third of the time.
    """
    text = F.coalesce(content, F.lit(""))
    return F.array_remove(F.when(text.contains("\r"), F.split(text, LINE_BREAK)).otherwise(F.split(text, "\n")), "")


def _header_names(content: Column) -> Column:
    header = F.regexp_extract(F.coalesce(content, F.lit("")), HEADER_PATTERN, 1)
    return F.when(header == "", F.array().cast("array<string>")).otherwise(F.split(header, ";"))


def header_only(content: Column) -> Column:
    """A text with the same header as ``content`` and no lines below it."""
    return F.concat(F.regexp_extract(F.coalesce(content, F.lit("")), HEADER_PATTERN, 1), F.lit("\r\n"))


def _missing(names: Column) -> Column:
    return F.array_except(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), names)


def data_lines(content: Column) -> Column:
    """Number of non-empty lines below the header."""
    return F.greatest(F.size(_lines(content)) - 1, F.lit(0)).cast("long")


def file_headers(landed: DataFrame) -> DataFrame:
    """Per landed file: header names, missing required columns, validity, data lines."""
    return (landed.withColumn("_names", _header_names(F.col("content")))
            .withColumn("missing", _missing(F.col("_names")))
            .withColumn("valid", F.size("missing") == 0)
            .withColumn("n_data_lines", data_lines(F.col("content"))))


def validate_headers(landed: DataFrame) -> DataFrame:
    """Accept a file only when its header names all six required columns."""
    return file_headers(landed).select("file_name", "valid", "missing", "n_data_lines")


def invalid_files(landed: DataFrame) -> DataFrame:
    """Files that cannot be read, with the reason: 'empty' or 'missing columns'."""
    names = _header_names(F.col("content"))
    checked = landed.select("file_name", "run_id", names.alias("_names"))
    return (checked.withColumn("missing", _missing(F.col("_names")))
            .where(F.size("missing") > 0)
            .select("file_name", "run_id",
                    F.when(F.size("_names") == 0, F.lit("empty"))
                    .otherwise(F.lit("missing columns")).alias("reason"),
                    "missing"))


def read_sensor_csv(landed: DataFrame, with_reason: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed reading per data line of every valid file, bound by header name.

    ``line_no`` counts the file's non-empty data lines from 1.  ``measures``
    lists which of P1, P2, temperature, humidity, pressure the header has;
    measures the header lacks are NULL.  With ``with_reason`` a ``reason``
    column (NULL for a kept reading) is computed in the same projection.  Columns
    named in ``keep`` are carried over from the file to its readings.

    Validity is decided from the header alone, the text is split into lines
    once per file, and ``posexplode_outer`` is used so no size filter is
    inferred that would split it again.
    """
    checked = landed.select("file_name", "content", *keep,
                            _header_names(F.col("content")).alias("_names"))
    files = checked.where(F.size(_missing(F.col("_names"))) == 0)
    names = F.col("_names")
    wanted = ["sensor_id", "sensor_type", "location", "lat", "lon", "timestamp"] + MEASURES
    present = F.array(*[F.lit(m) for m in MEASURES])
    lines = _lines(F.col("content"))
    files = files.select(
        "file_name", *keep,
        F.filter(present, lambda m: F.array_contains(names, m)).alias("measures"),
        F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))).alias("_data"),
        *[(F.array_position(names, c).cast("int") - 1).alias(f"_i_{c}") for c in wanted],
    )
    exploded = (files.select("file_name", "measures", *keep, *[f"_i_{c}" for c in wanted],
                             F.posexplode_outer("_data").alias("_pos", "_line"))
                .where(F.col("_line").isNotNull()))
    cells = exploded.withColumn("_cells", F.split(F.col("_line"), ";"))

    def field(c: str) -> Column:
        return F.get(F.col("_cells"), F.col(f"_i_{c}"))

    # Decimals are parsed as one array.  With a parser for each column, the loop that Spark generates
    # over the lines grows so long that it takes about 1.7 times the CPU time.
    decimals = ["lat", "lon", *MEASURES]
    parsed = cells.select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"),
        parse_int(field("sensor_id")).alias("sensor_id"), field("sensor_type").alias("sensor_type"),
        parse_int(field("location")).alias("location_id"), parse_timestamp(field("timestamp")).alias("timestamp"),
        "measures", F.transform(F.array(*[field(c) for c in decimals]), parse_double).alias("_decimals"), *keep)
    values = {c: F.col("_decimals")[i].alias(MEASURE_COLUMNS.get(c, c)) for i, c in enumerate(decimals)}
    out = parsed.select("file_name", "line_no", "sensor_id", "sensor_type", "location_id", values["lat"], values["lon"],
                        "timestamp", "measures", *[values[m] for m in MEASURES], *keep)
    if with_reason:
        out = out.withColumn("reason", rejection_reason(out))
    return out


def rejection_reason(readings: DataFrame) -> Column:
    """NULL for a kept reading, else 'incomplete' or 'implausible'.

    Only measures named in the file's header are judged: a column the header
    lacks never drops a line, a present but blank value does.
    """
    has = {m: F.array_contains(F.col("measures"), m) for m in MEASURES}
    value = {m: F.col(MEASURE_COLUMNS[m]) for m in MEASURES}
    incomplete = (F.col("sensor_id").isNull() | F.col("location_id").isNull()
                  | F.col("timestamp").isNull())
    for m in MEASURES:
        incomplete = incomplete | (has[m] & value[m].isNull())
    implausible = F.lit(False)
    for m in MEASURES:
        lo, hi = MEASURE_BOUNDS[m]
        implausible = implausible | (has[m] & ~value[m].between(lo, hi))
    return (F.when(incomplete, F.lit("incomplete"))
            .when(implausible, F.lit("implausible")))


def classify_readings(readings: DataFrame) -> DataFrame:
    """Readings with a ``reason`` column (NULL when the reading is kept)."""
    if "reason" in readings.columns:
        return readings
    return readings.withColumn("reason", rejection_reason(readings))


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings that are complete and plausible, values unchanged."""
    return (classify_readings(readings).where(F.col("reason").isNull())
            .select("file_name", "line_no", "sensor_id", "location_id", "timestamp",
                    *MEASURE_OUTPUTS, "measures"))


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Readings that cleaning drops, with the reason."""
    return (classify_readings(readings).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason"))


def _literal_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def hourly_means(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Mean of each measure per (file, sensor, location, clock hour).

    Columns named in ``keep`` tell copies of a file apart and are carried over.  Hours without readings give no row.  Two flags record whether the file
    measures particles or weather, which decides the fact table(s) a row feeds.
    """
    measures = F.col("measures")
    keyed = clean.select(
        *keep, "file_name", "sensor_id", "location_id",
        time_id(F.col("timestamp")).alias("time_id"),
        F.arrays_overlap(measures, _literal_array(PARTICLE_MEASURES)).alias("has_particles"),
        F.arrays_overlap(measures, _literal_array(WEATHER_MEASURES)).alias("has_weather"),
        *MEASURE_OUTPUTS)
    hourly = (keyed.groupBy(*keep, "file_name", "sensor_id", "location_id", "time_id",
                            "has_particles", "has_weather")
              .agg(F.count(F.lit(1)).alias("n_readings"),
                   *[F.avg(c).alias(c) for c in MEASURE_OUTPUTS]))
    return hourly.select(*keep, "file_name", "sensor_id", "location_id", "time_id",
                         hour_start(F.col("time_id")).alias("hour_start"),
                         "n_readings", *MEASURE_OUTPUTS, "has_particles", "has_weather")


HOURLY_COLUMNS = ["file_name", "sensor_id", "location_id", "time_id", "hour_start",
                  "n_readings"] + MEASURE_OUTPUTS
