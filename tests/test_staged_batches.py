"""Loading by way of staged files gives the facts that the batches themselves give."""

from airstar import jobs
from airstar.plans.warehouse import build_warehouse
from airstar.session import work_dir


def test_first_batch_wins_and_all_dimensions_count(spark, sf001):
    raw, places, zones = (spark.read.parquet(f"{sf001}/{x}.parquet") for x in ("raw_files", "place_boundaries", "timezone_boundaries"))
    key = lambda r: (r.location_id, r.time_id, r.sensor_id)
    wanted, locations = {}, set()
    for part in ("run_id > 40", "run_id <= 40"):
        wh = build_warehouse(spark, raw.where(part), places, zones, work_dir(spark, "part"))
        wanted |= {key(r): (r.temperature, r.humidity, r.pressure) for r in wh.staged("temperature_facts").collect()}
        locations |= {r.location_id for r in wh.table("location").collect()}
    found = {key(r): (r.temperature, r.humidity, r.pressure) for r in jobs.load_staged_batches(spark, sf001).collect()}
    assert found == {k: v for k, v in wanted.items() if k[0] in locations}
    assert any(v[2] is None for v in found.values()) and len(found) > 50
