"""Parts of archive URLs and raw file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstar.functions.parsing import strict_date

# Root of the sensor archive whose folders and files are crawled.
ARCHIVE_ROOT = "https://archive.example.net/"

FILE_NAME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})_(.*?)_sensor_([0-9]+)"


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def folder_of_url(url: Column, root: str = ARCHIVE_ROOT) -> Column:
    """Archive-relative folder of a file URL: after the root, up to its last '/'."""
    return F.regexp_extract(url, "^" + root.replace(".", r"\.") + r"(.*/)[^/]*$", 1)


def file_day(file_name: Column) -> Column:
    """Date given by the first ten characters of a raw file name."""
    return strict_date(F.substring(file_name, 1, 10))


def type_token(file_name: Column) -> Column:
    """Text between the first '_' and '_sensor_' (the lower-case sensor type)."""
    return F.regexp_extract(file_name, r"^[^_]*_(.*?)_sensor_", 1)


def file_sensor_id(file_name: Column) -> Column:
    """Digits after '_sensor_' in a raw file name."""
    return F.regexp_extract(file_name, r"_sensor_([0-9]+)", 1).try_cast("int")


def is_indoor(file_name: Column) -> Column:
    """A sensor is indoor when its file's base name contains 'indoor' (case-sensitive)."""
    return base_name(file_name).contains("indoor")
