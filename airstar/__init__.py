"""airstar: an hourly environmental-sensor warehouse built on Spark.

Raw daily CSV downloads (one file per sensor per day) are landed, validated,
parsed by header name, cleaned, averaged per clock hour and loaded into a
star schema of three dimensions (sensor, time, location) and two facts
(concentration, temperature).  Locations are reverse-geocoded against
user-supplied polygon tables.  The archive crawl (listing pages, folder
ledger, fetch log) is handled by the same DataFrame operators, and the
analytical questions are plain DataFrame queries over the loaded tables.
"""

from airstar.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
