"""Runnable jobs: each takes a SparkSession and a data folder, returns a DataFrame.

A data folder holds the input tables as ``<name>.parquet``: ``raw_files``,
``fetch_log``, ``listing_pages``, ``folder_ledger``, ``run_requests``,
``place_boundaries`` and ``timezone_boundaries``.  Jobs that answer questions
from the star schema share one materialised warehouse per input fingerprint,
stored below ``spark.checkpoint.dir``; it is built on first use.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import pathlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar import schemas as SCHEMAS

from airstar.operators import archive as A
from airstar.operators import dimensions as D
from airstar.operators import geo as G
from airstar.operators import quality as QA
from airstar.operators import readings as R
from airstar.plans import crawl as C
from airstar.plans import incremental as INC
from airstar.plans import ledger as LEDGER
from airstar.plans import maintenance as M
from airstar.plans import queries as Q
from airstar.plans import runs as RUNS
from airstar.plans import staging as STAGING
from airstar.plans import warehouse as W
from airstar.plans.warehouse import Warehouse, materialized_warehouse
from airstar.session import checkpoint_root, work_dir
from airstar.sources import jdbc as JDBC
from airstar.sources import landing as L
from airstar.sources import staged as S
from airstar.sources.fetch import fetch_from_mirror
from airstar.sources.landing import LANDED_COLUMNS
from airstar.sources.tables import WAREHOUSE_INPUTS, fingerprint, read_table, table_path


def _code_digest() -> str:
    """Digest of this package's source, so a changed build never reuses old tables."""
    digest = hashlib.sha256()
    package = pathlib.Path(__file__).resolve().parent
    for path in sorted(package.rglob("*.py")):
        digest.update(path.relative_to(package).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def warehouse_for(spark: SparkSession, data_dir: str) -> Warehouse:
    """The loaded warehouse for a data folder, built once per input and code version."""
    sig = fingerprint(spark, [table_path(data_dir, n) for n in WAREHOUSE_INPUTS])
    root = f"{checkpoint_root(spark)}/warehouse/{sig}-{_code_digest()}"
    return materialized_warehouse(spark, read_table(spark, data_dir, "raw_files"),
                                  read_table(spark, data_dir, "place_boundaries"),
                                  read_table(spark, data_dir, "timezone_boundaries"), root)


# --- questions over the star schema -------------------------------------------------

def locations_by_country(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Distinct locations with a particle fact in ``year``, per country."""
    return Q.locations_by_country(warehouse_for(spark, data_dir), year)


def approx_locations_by_country(spark: SparkSession, data_dir: str,
                                year: int = 2024) -> DataFrame:
    """locations_by_country estimated with a distinct-count sketch."""
    return Q.approx_locations_by_country(warehouse_for(spark, data_dir), year)


def locations_by_city(spark: SparkSession, data_dir: str, year: int = 2024,
                      country: str = "Veloria") -> DataFrame:
    """Distinct locations with a particle fact in ``year``, per city of ``country``."""
    return Q.locations_by_city(warehouse_for(spark, data_dir), year, country)


def sensors_for_city(spark: SparkSession, data_dir: str, year: int = 2024,
                     country: str = "Veloria", city: str = "Aldmere",
                     start: dt.datetime = Q.DEFAULT_START,
                     end: dt.datetime = Q.DEFAULT_END) -> DataFrame:
    """Distinct sensor types and locations with particle facts in a city and range."""
    return Q.sensors_for_city(warehouse_for(spark, data_dir), year, country, city, start, end)


def location_measurements(spark: SparkSession, data_dir: str, location_id: int = 9001,
                          start: dt.datetime = Q.DEFAULT_START,
                          end: dt.datetime = Q.DEFAULT_END, limit: int = 100) -> DataFrame:
    """Up to ``limit`` hourly particle values of one location, in key order."""
    return Q.location_measurements(warehouse_for(spark, data_dir), location_id, start, end,
                                   limit)


def city_measurements(spark: SparkSession, data_dir: str, country: str = "Veloria",
                      city: str = "Aldmere", start: dt.datetime = Q.DEFAULT_START,
                      end: dt.datetime = Q.DEFAULT_END, limit: int = 100) -> DataFrame:
    """Up to ``limit`` hourly particle values with coordinates for one city."""
    return Q.city_measurements(warehouse_for(spark, data_dir), country, city, start, end,
                               limit)


def combined_measurements(spark: SparkSession, data_dir: str, location_id: int = 9001,
                          start: dt.datetime = Q.DEFAULT_START,
                          end: dt.datetime = Q.DEFAULT_END) -> DataFrame:
    """Particle and weather facts of one location paired by hour (full outer join)."""
    return Q.combined_measurements(warehouse_for(spark, data_dir), location_id, start, end)


def available_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour in the time dimension, newest first."""
    return Q.available_hours(warehouse_for(spark, data_dir))


def star_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Particle facts flattened with hour, place and sensor attributes."""
    return Q.star_measurements(warehouse_for(spark, data_dir))


def daily_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean particle values per country, city and UTC day."""
    return Q.daily_city_means(warehouse_for(spark, data_dir))


def hourly_profile_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fine particles per city and UTC hour of day."""
    return Q.hourly_profile_by_city(warehouse_for(spark, data_dir))


def country_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active locations, mean temperature and mean fine particles per country and month."""
    return Q.country_monthly_summary(warehouse_for(spark, data_dir))


def sensor_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with a loaded fact per sensor and day."""
    return Q.sensor_daily_coverage(warehouse_for(spark, data_dir))


def latest_reading_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's latest loaded hour with measures from both fact tables."""
    return Q.latest_reading_per_sensor(warehouse_for(spark, data_dir))


def colocated_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of fine particles between co-located sensors, per location and hour."""
    return Q.colocated_spread(warehouse_for(spark, data_dir))


def particle_episodes(spark: SparkSession, data_dir: str, limit: float = 15.0) -> DataFrame:
    """Stretches of hours in which a city's mean fine particles stay above ``limit``."""
    return Q.particle_episodes(warehouse_for(spark, data_dir), limit)


def sensor_vs_neighbours(spark: SparkSession, data_dir: str, radius: float = 50.0) -> DataFrame:
    """Each particle sensor compared with the others within ``radius`` km, hour by hour."""
    return Q.sensor_vs_neighbours(warehouse_for(spark, data_dir), radius)


def approx_p2_quantiles_by_city(spark: SparkSession, data_dir: str,
                                year: int = 2024) -> DataFrame:
    """Approximate median and 90th percentile of hourly fine particles per city."""
    return Q.approx_p2_quantiles_by_city(warehouse_for(spark, data_dir), year)


def nearest_locations(spark: SparkSession, data_dir: str, latitude: float = 51.9,
                      longitude: float = 7.9, k: int = 10) -> DataFrame:
    """The k loaded locations nearest to a point."""
    return Q.nearest_locations(warehouse_for(spark, data_dir), latitude, longitude, k)


def ad_hoc_warehouse_sql(spark: SparkSession, data_dir: str,
                         sql: str = "SELECT l.country, count(*) AS n_facts "
                                    "FROM concentration c JOIN location l "
                                    "ON c.location_id = l.location_id "
                                    "GROUP BY l.country") -> DataFrame:
    """Arbitrary SQL over the five warehouse tables, registered as views."""
    return Q.ad_hoc_sql(warehouse_for(spark, data_dir), sql)


# --- landing, parsing, cleaning and the warehouse tables ----------------------------

def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed copy per raw file name (the newest download), stored by day."""
    return warehouse_for(spark, data_dir).landed().select(*LANDED_COLUMNS)


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, sensor type, sensor id, indoor flag and copy count of each file name."""
    return L.file_catalog(read_table(spark, data_dir, "raw_files"))


def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header check of every landed file, with the missing required columns."""
    return R.validate_headers(warehouse_for(spark, data_dir).landed())


def quarantine_invalid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed files set aside as unreadable, with the reason."""
    return warehouse_for(spark, data_dir).staged("invalid_files")


def _staged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings of the warehouse build, with their rejection reason."""
    return warehouse_for(spark, data_dir).staged("readings")


def read_sensor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every valid landed file as a typed reading."""
    return _staged_readings(spark, data_dir).select(*R.READING_COLUMNS)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that are complete and plausible."""
    return R.clean_readings(_staged_readings(spark, data_dir)).drop("measures")


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that cleaning dropped, with the reason (the quarantine table)."""
    return warehouse_for(spark, data_dir).staged("rejected_readings")


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means per file, sensor, location and hour."""
    return warehouse_for(spark, data_dir).staged("hourly").select(*R.HOURLY_COLUMNS)


def concentration_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Particle facts before key checks."""
    return warehouse_for(spark, data_dir).staged("concentration_facts")


def temperature_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather facts before key checks."""
    return warehouse_for(spark, data_dir).staged("temperature_facts")


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse hour dimension."""
    return D.time_dimension(warehouse_for(spark, data_dir).staged("hourly"))


def sensor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per sensor from its first raw line."""
    return warehouse_for(spark, data_dir).staged("sensors")


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest place containing each location's first coordinates."""
    coords = warehouse_for(spark, data_dir).staged("coordinates")
    return G.reverse_geocode(coords, read_table(spark, data_dir, "place_boundaries"))


def assign_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timezone polygon containing each location's first coordinates."""
    coords = warehouse_for(spark, data_dir).staged("coordinates")
    return G.assign_timezone(coords, read_table(spark, data_dir, "timezone_boundaries"))


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded locations with place names and timezone."""
    coords = warehouse_for(spark, data_dir).staged("coordinates")
    return D.location_dimension(coords, read_table(spark, data_dir, "place_boundaries"),
                                read_table(spark, data_dir, "timezone_boundaries"))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts not loaded because a dimension key is missing, with what is missing."""
    return warehouse_for(spark, data_dir).orphans().drop("batch_id")


def warehouse_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded concentration fact table."""
    return warehouse_for(spark, data_dir).table("concentration")


def warehouse_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded temperature fact table."""
    return warehouse_for(spark, data_dir).table("temperature")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch job into a fresh folder; row count of each table."""
    wh = W.build_warehouse(spark, read_table(spark, data_dir, "raw_files"),
                           read_table(spark, data_dir, "place_boundaries"),
                           read_table(spark, data_dir, "timezone_boundaries"),
                           work_dir(spark, "build"))
    return wh.row_counts()


def reset_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse of its own, then drop its five tables and create them empty.

    One row per table and column, with the table's row counts before and after.
    """
    wh = W.build_warehouse(spark, read_table(spark, data_dir, "raw_files"),
                           read_table(spark, data_dir, "place_boundaries"),
                           read_table(spark, data_dir, "timezone_boundaries"),
                           work_dir(spark, "reset"))
    return W.reset_star_schema(wh)


# --- quality reports ----------------------------------------------------------------

def _file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    return QA.per_file_quality(wh.landed(), wh.staged("hourly"),
                               wh.staged("rejected_readings"))


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late lines and new hours of files downloaded more than once."""
    return QA.late_readings_report(read_table(spark, data_dir, "raw_files"))


def location_coordinate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations reported with several coordinate pairs, with the kept pair."""
    return QA.location_coordinate_conflicts(_staged_readings(spark, data_dir))


def sensor_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors reported with several type texts, with the kept text."""
    return QA.sensor_type_conflicts(_staged_readings(spark, data_dir))


def folder_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed, landed, valid files and kept readings per archive folder."""
    listed = A.listed_files(read_table(spark, data_dir, "listing_pages"))
    return QA.folder_quality_report(listed, _file_quality(spark, data_dir))


def reading_quality_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid files, incomplete and implausible readings per sensor type."""
    return QA.reading_quality_by_type(_file_quality(spark, data_dir))


# --- the archive crawl --------------------------------------------------------------

DEFAULT_RANGE = ("2023-12-20", "2024-03-05")


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of every fetched listing page, classified."""
    return A.listing_links(read_table(spark, data_dir, "listing_pages"))


def discover_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day folders linked from the archive root and its year pages."""
    return A.discover_folders(read_table(spark, data_dir, "listing_pages"))


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, inclusive bounds of each requested date range."""
    return A.validate_run_requests(read_table(spark, data_dir, "run_requests"))


def folders_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discovered folders inside each valid run request."""
    return A.folders_in_range(
        A.discover_folders(read_table(spark, data_dir, "listing_pages")),
        A.validate_run_requests(read_table(spark, data_dir, "run_requests")))


def register_new_folders(spark: SparkSession, data_dir: str, start: str = DEFAULT_RANGE[0],
                         end: str = DEFAULT_RANGE[1]) -> DataFrame:
    """The ledger with the range's new folders added as unprocessed (written)."""
    lo, hi = C.validated_range(start, end)
    return C.register_folders(spark, read_table(spark, data_dir, "listing_pages"),
                              read_table(spark, data_dir, "folder_ledger"), lo, hi,
                              work_dir(spark, "ledger"))


def pending_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger folders still waiting for download, whatever their date."""
    return A.pending_folders(register_new_folders(spark, data_dir))


def build_download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """File URLs to download per pending folder (written per folder)."""
    pending = pending_folders(spark, data_dir)
    manifest = A.build_download_manifest(pending, read_table(spark, data_dir, "listing_pages"))
    return C.write_manifest(manifest, work_dir(spark, "manifest")).select(
        "folder", "url", "file_name", "gz")


def download_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, final status and success of each URL within each run."""
    return A.download_outcomes(read_table(spark, data_dir, "fetch_log"))


def folder_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every attempted file of each folder has settled."""
    return A.folder_completion(read_table(spark, data_dir, "fetch_log"))


def mark_processed_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered ledger with complete folders marked processed (written)."""
    ledger = register_new_folders(spark, data_dir)
    marked = A.mark_processed(ledger, A.folder_completion(read_table(spark, data_dir,
                                                                     "fetch_log")))
    run = work_dir(spark, "ledger")
    out = C.write_ledger(spark, marked, f"{run}/ledger")
    manifest = A.build_download_manifest(A.pending_folders(ledger),
                                         read_table(spark, data_dir, "listing_pages"))
    C.write_manifest(manifest, f"{run}/manifest")
    C.discard_manifests(spark, f"{run}/manifest", out)
    return out


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs whose download never settled, with their last failure."""
    return A.retry_queue(read_table(spark, data_dir, "fetch_log"))


def work_off_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared ledger after all valid run requests, with the requests that asked for each folder."""
    path = work_dir(spark, "shared-ledger")
    LEDGER.add_events(read_table(spark, data_dir, "folder_ledger"), path)
    return LEDGER.work_off_requests(spark, validate_run_requests(spark, data_dir), discover_folders(spark, data_dir),
                                    folder_completion(spark, data_dir), path)


def run_for_date_range(spark: SparkSession, data_dir: str, start: str = "2024-01-17",
                       end: str = "2024-03-05") -> DataFrame:
    """The daily job for a date range: register, list, take downloads, load, mark."""
    def t(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)
    return C.run_for_date_range(spark, t("listing_pages"), t("folder_ledger"), t("fetch_log"),
                                t("raw_files"), t("place_boundaries"),
                                t("timezone_boundaries"), start, end, work_dir(spark, "run"))


def fetch_files_from_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, attempts and content of every manifest URL, downloaded once from a mirror."""
    return fetch_from_mirror(build_download_manifest(spark, data_dir), read_table(spark, data_dir, "archive_mirror"),
                             work_dir(spark, "downloads")).select(
        "url", F.col("status").alias("http_status"), "attempts", "content")


def ingest_archive(spark: SparkSession, data_dir: str, start: str = DEFAULT_RANGE[0],
                   end: str = DEFAULT_RANGE[1]) -> DataFrame:
    """Particle facts after a whole crawl: register, download, land, load, mark folders."""
    def t(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)
    run_dir = work_dir(spark, "archive")
    wh = Warehouse(spark, f"{run_dir}/warehouse")
    C.ingest_archive(wh, t("listing_pages"), t("folder_ledger"),
                     lambda manifest, path: fetch_from_mirror(manifest, t("archive_mirror"), path),
                     t("place_boundaries"), t("timezone_boundaries"), start, end, run_dir)
    return wh.table("concentration")


# --- incremental loads, replay, exports ---------------------------------------------

TARGET_LAST_RUN = 40


def _two_batch_warehouse(spark: SparkSession, data_dir: str,
                         last_run: int = TARGET_LAST_RUN) -> Warehouse:
    """A warehouse loaded from runs up to ``last_run``, then merged with the later runs."""
    def t(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)
    return INC.load_in_batches(spark, INC.split_by_run(t("raw_files"), last_run),
                               t("place_boundaries"), t("timezone_boundaries"),
                               work_dir(spark, "increment"))


def merge_sensor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors of a later batch appended to a stored sensor table; stored rows win."""
    return INC.merge_sensors(spark, INC.split_by_run(read_table(spark, data_dir, "raw_files"), TARGET_LAST_RUN),
                             work_dir(spark, "sensors"))


def insert_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Particle facts of a later batch appended only for keys not yet stored."""
    return _two_batch_warehouse(spark, data_dir).table("concentration")


def _downloads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, data_dir, name) for name in WAREHOUSE_INPUTS)


def _stored_warehouse(spark: SparkSession, data_dir: str, runs_per_batch: int | None = None) -> Warehouse:
    """A warehouse of its own in which every run has only added rows to those of earlier runs."""
    raw, places, zones = _downloads(spark, data_dir)
    wh = Warehouse(spark, work_dir(spark, "stored"))
    first, last = raw.agg(F.min("run_id"), F.max("run_id")).first()
    step = runs_per_batch or (last or 0) - (first or 0) + 1
    for number, run in enumerate(range(first or 0, (last or 0) + 1, step)):
        RUNS.load_runs(wh, raw.where(F.col("run_id").between(run, run + step - 1)), places, zones, number)
    return wh


def stale_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored particle facts that late or corrected downloads have made outdated, with both values."""
    return M.stale_facts(_stored_warehouse(spark, data_dir).table("concentration"),
                         warehouse_for(spark, data_dir).table("concentration"))


def reload_date_range(spark: SparkSession, data_dir: str, start: str = "2024-02-01", end: str = "2024-02-15") -> DataFrame:
    """Particle facts after those of a range of days were rebuilt from the newest raw files."""
    wh = _stored_warehouse(spark, data_dir)
    M.reload_days(wh, warehouse_for(spark, data_dir), *C.validated_range(start, end))
    return wh.table("concentration")


def compact_fact_tables(spark: SparkSession, data_dir: str, max_rows: int = M.ROWS_PER_FILE) -> DataFrame:
    """Rows and data files of each stored day after the small files of many runs were merged."""
    return M.compact_facts(_stored_warehouse(spark, data_dir, runs_per_batch=10), work_dir(spark, "compact"), max_rows)


def load_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather facts loaded from two batches of staged CSV files with differing headers."""
    raw, places, zones = _downloads(spark, data_dir)
    root = work_dir(spark, "staged-batches")
    for number, batch in enumerate(INC.split_by_run(raw, TARGET_LAST_RUN), 1):
        STAGING.stage_batch(spark, batch, places, zones, f"{root}/work/{number}", f"{root}/staged", number)
    wh = Warehouse(spark, f"{root}/warehouse")
    STAGING.load_staged(wh, f"{root}/staged")
    return wh.table("temperature")


def replay_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every retained raw file into a loaded warehouse; rows added per table."""
    def t(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)
    wh = W.build_warehouse(spark, t("raw_files"), t("place_boundaries"),
                           t("timezone_boundaries"), work_dir(spark, "replay"))
    return INC.replay(wh, t("raw_files"), t("place_boundaries"), t("timezone_boundaries"))


def export_facts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact table exported as CSV under a name derived from its rows."""
    wh = warehouse_for(spark, data_dir)
    folder = work_dir(spark, "export")
    parts = []
    for fact in ("concentration", "temperature"):
        name, path = S.export_named_batch(wh.table(fact), f"{folder}/{fact}")
        back = S.read_csv(spark, path, SCHEMAS.WAREHOUSE_SCHEMAS[fact])
        parts.append(back.agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(fact).alias("fact_table"), F.lit(name).alias("batch_name"),
                             "n_rows"))
    return parts[0].unionByName(parts[1])


def staged_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the five tables as CSV, read all back typed; returns the location table."""
    wh = warehouse_for(spark, data_dir)
    folder = work_dir(spark, "staged")
    for name in SCHEMAS.LOAD_ORDER:
        S.write_csv(wh.table(name), f"{folder}/{name}")
    back = {name: S.read_csv(spark, f"{folder}/{name}", SCHEMAS.WAREHOUSE_SCHEMAS[name])
            for name in SCHEMAS.LOAD_ORDER}
    return back["location"]


def publish_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema twice into an embedded database; rows per table."""
    wh = warehouse_for(spark, data_dir)
    url = JDBC.derby_url(work_dir(spark, "jdbc") + "/db")
    for _ in range(2):
        JDBC.publish_star_schema(spark, wh.tables(), url)
    return JDBC.database_counts(spark, url)
