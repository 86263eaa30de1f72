"""Reports that must not copy every accident many times on its way to a result."""

import random
from datetime import datetime, timedelta

from roadlens.operators import proximity
from roadlens.plans.drilldown import place_drilldown_totals

from conftest import shuffled_rows

POINTS = "city string, street string, id string, start_time timestamp_ntz, lat double, lng double"


def test_drilldown_totals_do_not_copy_ids_for_every_level(spark):
    rows = [("TX", f"County {i % 2}", f"City {i % 4}", f"Street {i % 8}", f"A-{i}") for i in range(2000)]
    rows += [("TX", "County 0", "City 0", "Street 4", "A-0"), ("CA", None, None, None, "A-0"), ("CA", None, None, None, None)]
    totals = place_drilldown_totals(spark.createDataFrame(rows, "state string, county string, city string, street string, id string"))
    assert shuffled_rows(totals) < 3 * len(rows)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in totals.collect()}
    assert got[0, None, None, None, None] == (2003, 2000)
    assert got[1, "TX", None, None, None] == (2001, 2000)
    assert got[1, "CA", None, None, None] == got[4, "CA", None, None, None] == (2, 1)
    assert got[3, "TX", "County 0", "City 0", None] == (501, 500)
    assert got[4, "TX", "County 0", "City 0", "Street 4"] == (251, 251)


def test_nearby_pairs_send_few_copies(spark):
    rng = random.Random(1)
    rows = [
        ("Springfield", "Main St", f"A-{i}", datetime(2020, 1, 1) + timedelta(minutes=rng.randrange(500_000)),
         40 + rng.random() / 5, -90 + rng.random() / 5)
        for i in range(2000)
    ]
    assert shuffled_rows(proximity.close_pairs(spark.createDataFrame(rows, POINTS), ["city", "street"], 0.5, 30)) < 6 * len(rows)


def test_clusters_compare_few_points_of_a_dense_place(spark, monkeypatch):
    """Two dense places on one street, too far apart to be linked."""
    rng = random.Random(2)
    rows = [("Springfield", "Main St", f"B-{i}", 40 + rng.random() / 1000, -90 + rng.random() / 1000 + i % 2 / 50) for i in range(4000)]
    nodes = spark.createDataFrame(rows, "city string, street string, id string, lat double, lng double")
    sent = []

    def counted(step):
        def run(df, *args):
            sent.append(shuffled_rows(df))
            return step(df, *args)

        return run

    monkeypatch.setattr(proximity, "write_stage", counted(getattr(proximity, "write_stage", None)), raising=False)
    monkeypatch.setattr(proximity, "connected_components", counted(proximity.connected_components))
    found = proximity.linked_components(nodes, ["city", "street"], 0.5).collect()
    assert {(r["component"], r["size"]) for r in found} == {("B-0", 2000), ("B-1", 2000)}
    assert sum(sent) < 3 * len(rows)


def test_clusters_linked_by_points_that_do_not_stand_for_their_part(spark):
    """Neighbouring groups of points whose only link within reach is one pair on the facing sides."""
    step = 0.5 / 6371 * 180 / 3.141592653589793  # half a kilometre of latitude in degrees
    links = 0
    for shift in range(6):
        south = 10.0 + shift * step / 7
        rows = [("Springfield", "Main St", f"C-{i}", south + i * step / 50, 20.0) for i in range(6)]
        top = rows[-1][3]
        rows += [("Springfield", "Main St", f"D-{i}", top + step * 0.999 + i * step / 50, 20.0) for i in range(6)]
        found = proximity.linked_components(
            spark.createDataFrame(rows, "city string, street string, id string, lat double, lng double"), ["city", "street"], 0.5
        ).collect()
        links += {(r["component"], r["size"]) for r in found} == {("C-0", 12)}
    assert links == 6
