"""Crawling the sensor archive: listing pages, folder ledger and the fetch log.

The archive serves a root page listing day folders and year folders, year
pages listing that year's day folders, and day folder pages (possibly split
into shards) listing one CSV per sensor.  These operators turn fetched pages
into links, folders and download manifests, keep the ledger of processed
folders, and summarise the per-attempt fetch log.  All of them are joins and
aggregations over small-to-medium tables; none needs Python on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar.functions.html import FOLDER_LINK_PATTERN, hrefs, link_kind
from airstar.functions.parsing import strict_date
from airstar.functions.paths import ARCHIVE_ROOT
from airstar.functions.timekeys import wall_clock_as_utc

SETTLED_STATUSES = (200, 404)


def _ok_pages(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def listing_links(pages: DataFrame) -> DataFrame:
    """Every link of every fetched page, classified, with the number of page copies."""
    per_copy = _ok_pages(pages).select(
        "page_url", F.explode(F.array_distinct(hrefs(F.col("html")))).alias("href"))
    return (per_copy.groupBy("page_url", "href").agg(F.count(F.lit(1)).alias("n_copies"))
            .select("page_url", "href", link_kind(F.col("href")).alias("kind"), "n_copies"))


def discover_folders(pages: DataFrame, root: str = ARCHIVE_ROOT) -> DataFrame:
    """Day folders linked from the archive root and from its year pages.

    Links on year page ``YYYY/`` get ``YYYY/`` as a prefix.  ``folder_date`` is
    NULL when the name is not a real day.
    """
    escaped = root.replace(".", r"\.")
    ok = _ok_pages(pages).where(
        (F.col("page_url") == root) | F.col("page_url").rlike("^" + escaped + r"[0-9]{4}/$"))
    prefix = F.when(F.col("page_url") == root, F.lit("")).otherwise(
        F.substring(F.col("page_url"), len(root) + 1, 5))
    links = ok.select(prefix.alias("prefix"),
                      F.explode(F.array_distinct(hrefs(F.col("html")))).alias("href"))
    day = F.regexp_extract(F.col("href"), r"^([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return (links.where(F.col("href").rlike(FOLDER_LINK_PATTERN))
            .select(F.concat("prefix", day, F.lit("/")).alias("folder"),
                    strict_date(day).alias("folder_date"))
            .distinct())


def validate_run_requests(requests: DataFrame) -> DataFrame:
    """Parsed inclusive bounds of each run request and its day count."""
    start = strict_date(F.col("start_date"))
    end = strict_date(F.col("end_date"))
    checked = requests.select("request_id", start.alias("start"), end.alias("end"))
    valid = F.col("start").isNotNull() & F.col("end").isNotNull()
    return checked.select(
        "request_id", "start", "end", valid.alias("valid"),
        F.when(valid, F.greatest(F.datediff("end", "start") + 1, F.lit(0)))
        .cast("int").alias("n_days"))


def folders_in_range(folders: DataFrame, checked_requests: DataFrame) -> DataFrame:
    """Pairs of a valid request and a folder whose date lies in it (ends inclusive).

    Each valid request is expanded into its days and joined on the date, an
    equi-join, instead of a range condition evaluated for every pair.
    """
    days = (checked_requests.where(F.col("valid") & (F.col("n_days") > 0))
            .select("request_id", F.explode(F.sequence("start", "end")).alias("folder_date")))
    return (days.join(folders.where(F.col("folder_date").isNotNull()), "folder_date")
            .select("request_id", "folder", "folder_date"))


def new_folders(folders: DataFrame, ledger: DataFrame, start, end) -> DataFrame:
    """Discovered folders dated in [start, end] whose exact name the ledger lacks."""
    in_range = folders.where(F.col("folder_date").between(F.lit(start), F.lit(end)))
    return (in_range.join(ledger.select("folder"), "folder", "left_anti")
            .select("folder", F.lit(False).alias("processed")))


def register_new_folders(folders: DataFrame, ledger: DataFrame, start, end) -> DataFrame:
    """The whole ledger plus the new folders of the range as unprocessed."""
    return (ledger.select("folder", "processed")
            .unionByName(new_folders(folders, ledger, start, end)))


def pending_folders(ledger: DataFrame) -> DataFrame:
    """Ledger folders still waiting for download, whatever their date."""
    return ledger.where(~F.col("processed")).select("folder")


def build_download_manifest(pending: DataFrame, pages: DataFrame,
                            root: str = ARCHIVE_ROOT) -> DataFrame:
    """File URLs of each pending folder, from all shards and copies of its page."""
    links = (_ok_pages(pages)
             .select("page_url", F.explode(F.array_distinct(hrefs(F.col("html")))).alias("href"))
             .where(F.col("href").contains(".csv")))
    wanted = pending.select("folder", F.concat(F.lit(root), F.col("folder")).alias("page_url"))
    return (links.join(wanted, "page_url")
            .select("folder", F.concat("page_url", "href").alias("url"),
                    F.col("href").alias("file_name"))
            .dropDuplicates(["url"])
            .withColumn("gz", F.col("file_name").endswith(".gz")))


def listed_files(pages: DataFrame, root: str = ARCHIVE_ROOT) -> DataFrame:
    """Distinct '.csv' / '.csv.gz' hrefs of every folder page, with the folder."""
    escaped = root.replace(".", r"\.")
    links = (_ok_pages(pages)
             .select(F.regexp_extract("page_url", "^" + escaped + "(.*/)$", 1).alias("folder"),
                     F.explode(F.array_distinct(hrefs(F.col("html")))).alias("href"))
             .where(F.col("href").contains(".csv") & (F.col("folder") != "")))
    return links.distinct()


def _distinct_attempts(fetch_log: DataFrame) -> DataFrame:
    """The fetch log without rows logged twice (identical copies)."""
    return fetch_log.dropDuplicates(["url", "run_id", "attempt"])


def download_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Per URL and run: attempts, status of the last attempt, success, time span."""
    log = _distinct_attempts(fetch_log)
    return (log.groupBy("url", "run_id")
            .agg(F.min("folder").alias("folder"),
                 F.count_distinct("attempt").cast("int").alias("attempts"),
                 F.max_by("http_status", "attempt").alias("final_status"),
                 F.coalesce(F.bool_or(F.col("http_status") == 200), F.lit(False))
                 .alias("succeeded"),
                 wall_clock_as_utc(F.min("requested_at")).alias("first_at"),
                 wall_clock_as_utc(F.max("requested_at")).alias("last_at"))
            .select("url", "run_id", "folder", "attempts", "final_status", "succeeded",
                    "first_at", "last_at"))


def url_settlement(fetch_log: DataFrame) -> DataFrame:
    """Per URL: folder, whether any attempt returned 200 or 404, highest run."""
    return (fetch_log.groupBy("folder", "url")
            .agg(F.coalesce(F.bool_or(F.col("http_status").isin(*SETTLED_STATUSES)),
                            F.lit(False)).alias("settled"),
                 F.max("run_id").alias("last_run")))


def folder_completion(fetch_log: DataFrame) -> DataFrame:
    """A folder is complete when every URL attempted in it has settled."""
    per_url = url_settlement(fetch_log)
    return (per_url.groupBy("folder")
            .agg(F.count(F.lit(1)).alias("n_urls"),
                 F.count_if(F.col("settled")).alias("n_settled"),
                 F.max("last_run").alias("last_run"))
            .select("folder", "n_urls", "n_settled",
                    (F.col("n_urls") - F.col("n_settled")).alias("n_failed"),
                    (F.col("n_urls") == F.col("n_settled")).alias("complete"),
                    "last_run"))


def mark_processed(ledger: DataFrame, completion: DataFrame) -> DataFrame:
    """processed becomes true for complete folders and never reverts."""
    done = completion.where(F.col("complete")).select("folder", F.lit(True).alias("_done"))
    return (ledger.join(done, "folder", "left")
            .select("folder", (F.col("processed") | F.coalesce(F.col("_done"), F.lit(False)))
                    .alias("processed")))


def retry_queue(fetch_log: DataFrame) -> DataFrame:
    """URLs with no 200 or 404 in any run, with their last failure."""
    log = _distinct_attempts(fetch_log)
    per_url = (log.groupBy("url")
               .agg(F.min("folder").alias("folder"),
                    F.coalesce(F.bool_or(F.col("http_status").isin(*SETTLED_STATUSES)),
                               F.lit(False)).alias("settled"),
                    F.count_distinct("run_id").alias("n_runs"),
                    F.count(F.lit(1)).alias("n_attempts"),
                    F.max("run_id").alias("last_run"),
                    F.max_by(F.struct("http_status", "error"),
                             F.struct("run_id", "attempt")).alias("last")))
    return (per_url.where(~F.col("settled"))
            .select("url", "folder", "n_runs", "n_attempts", "last_run",
                    F.col("last.http_status").alias("last_status"),
                    F.col("last.error").alias("last_error")))
