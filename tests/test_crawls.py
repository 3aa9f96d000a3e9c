"""The crawl from the root address, and runs that share one folder ledger."""

import datetime as dt

from airstar.plans.ledger import add_events, carry_out, ledger_state, work_off_requests
from airstar.plans.root_crawl import DOCUMENT_BREAK, crawl_from_root
from airstar.plans.warehouse import run_together
from airstar.session import work_dir
from airstar.sources.fetch import fetch_from_mirror


def page(*links):
    return "".join(f'<a href="{x}">x</a>' for x in links)


def test_each_address_is_visited_once(spark):
    root = "https://example.org/"
    # A made-up site: a year page that links back, a day in two documents, one that fails twice and one that always does.
    site = {"": ([200], page("2023/", "2024-01-01/", "2024-01-01/?C=N", "../", "parquet/", "20234/", "2024-01-02/", "2024-01-03/", "2024-01-04/")),
            "2023/": ([200], page("2023-12-31/", "2022/", "../2024-01-01/")),
            "2023/2023-12-31/": ([503, 429, 200], page("a.csv", "b.csv.gz", "a.csv", "2023-12-30/") + '<a href="cut' + DOCUMENT_BREAK + page("c.csv", "a.csv")),
            "2024-01-01/": ([200], ""), "2024-01-02/": ([503] * 6 + [200], page("x.csv")), "2024-01-03/": ([503, None, None, None, 200], page("x.csv"))}
    mirror = spark.createDataFrame([(root + url, [{"status": s} for s in statuses], text.encode()) for url, (statuses, text) in site.items()],
                                   "url string, answers array<struct<status:int>>, body binary")
    fetched, folder = [], work_dir(spark, "crawl")

    def fetch(urls, path):
        fetched.extend(r.url for r in urls.collect())
        return fetch_from_mirror(urls, mirror, path)

    found = {r.url.removeprefix(root): tuple(r)[1:] for r in crawl_from_root(spark, fetch, folder, root).collect()}
    assert found == {"": ("root", "fetched", None), "2023/": ("year", "fetched", None), "2023/2023-12-31/": ("day", "fetched", 3),
                     "2024-01-01/": ("day", "fetched", 0), "2024-01-02/": ("day", "failed", None),
                     "2024-01-03/": ("day", "fetched", 1), "2024-01-04/": ("day", "missing", None)}
    assert sorted(fetched) == sorted(root + url for url in found)
    files = sorted(r.url.removeprefix(root) for r in spark.read.parquet(f"{folder}/files").collect())
    assert files == ["2023/2023-12-31/a.csv", "2023/2023-12-31/b.csv.gz", "2023/2023-12-31/c.csv", "2024-01-03/x.csv"]


DAYS = "folder string, folder_date date"


def test_runs_at_the_same_time_lose_nothing(spark):
    ledger = work_dir(spark, "ledger")
    add_events(spark.createDataFrame([("old/", False), ("done/", True)], "folder string, processed boolean"), ledger)
    complete = spark.createDataFrame([("old/", True), ("a/", True), ("b/", False), ("done/", False), ("new/", True)], "folder string, complete boolean")
    wanted = [spark.createDataFrame([(x,) for x in folders], "folder string") for folders in (["a/", "b/"], ["b/", "c/", "done/"], [])]
    run_together(*[lambda w=w: carry_out(spark, ledger, w, complete) for w in wanted * 2])
    assert {r.folder: r.processed for r in ledger_state(spark, ledger).collect()} == {
        "old/": True, "done/": True, "a/": True, "b/": False, "c/": False}


def test_requests_of_each_folder(spark):
    day = lambda n: dt.date(2024, 1, n)
    requests = spark.createDataFrame([(7, day(1), day(2), True, 2), (3, day(2), day(3), True, 2), (4, day(3), day(1), True, 0), (5, None, day(3), False, None)],
                                     "request_id long, start date, end date, valid boolean, n_days int")
    folders = spark.createDataFrame([(f"{n}/", day(n)) for n in range(1, 6)] + [("odd/", None)], DAYS)
    completion = spark.createDataFrame([("2/", True), ("5/", True)], "folder string, complete boolean")
    ledger = work_dir(spark, "ledger")
    add_events(spark.createDataFrame([("5/", False), ("x/", False)], "folder string, processed boolean"), ledger)
    found = {r.folder: (r.processed, r.requests) for r in work_off_requests(spark, requests, folders, completion, ledger).collect()}
    assert found == {"1/": (False, [7]), "2/": (True, [3, 7]), "3/": (False, [3]), "5/": (True, []), "x/": (False, [])}
