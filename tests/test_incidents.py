"""Incidents and connected components against plain Python."""

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from geoevents.operators.components import smallest_of_component
from geoevents.operators.incidents import spot_links
from geoevents.plans import feed


def roots(nodes, links):
    """Each node's smallest connected node."""
    root = {n: n for n in nodes}
    while True:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not changed:
            return root


def test_components(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k + 1000, k + 1001) for k in range(70)] + [(2000, k) for k in range(2001, 2050)]
    found = {r["node"]: r["root"] for r in smallest_of_component(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = roots({n for link in links for n in link}, links)
    assert found == {n: r for n, r in expected.items() if n != r}


def km(a, b):
    lat_a, lon_a, lat_b, lon_b = (math.radians(x) for x in (a.latitude, a.longitude, b.latitude, b.longitude))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incidents_equal_comparing_all_pairs(spark, data_root, tmp_dir, folder):
    base, members = f"{data_root}/{folder}", f"{tmp_dir}/members"
    events = {e.id: e for e in feed.unique_events(spark, base).collect() if None not in (e.time, e.latitude, e.longitude, e.prediction)}
    ordered = sorted(events.values(), key=lambda e: (e.prediction, e.time))
    links = []
    for k, a in enumerate(ordered):
        for b in ordered[k + 1:]:
            if b.prediction != a.prediction or (b.time - a.time).total_seconds() > 600:
                break
            if km(a, b) <= 5:
                links.append((a.id, b.id))
    expected = roots(events, links)
    found = feed.group_incidents(spark, base, members=members).collect()
    assert {r.id: r.incident_id for r in spark.read.parquet(members).collect()} == expected
    groups = collections.defaultdict(list)
    for e in events.values():
        groups[expected[e.id]].append(e)
    assert len(found) == len(groups) and len(links) > 0
    for row in found:
        group = groups[row.incident_id]
        assert (row.prediction, row.events, row.first_time, row.last_time) == (
            group[0].prediction, len(group), min(e.time for e in group), max(e.time for e in group))
        assert math.isclose(row.latitude, sum(e.latitude for e in group) / len(group))
        assert math.isclose(row.longitude, sum(e.longitude for e in group) / len(group))


def test_incident_at_the_date_line_with_its_hashtag(spark):
    from geoevents.operators import incidents
    rows = [(3, "2024-03-08 12:09:59", 10.0, 179.99, "#Flood #b", 7.0), (2, "2024-03-08 12:10:00", 10.0, -179.99, "#flood", 7.0),
            (1, "2024-03-08 12:20:00", 10.0, -179.99, "#A", 7.0), (4, "2024-03-08 12:20:00", 10.0, -179.99, "x", 1.0),
            (0, "2024-03-08 12:30:01", 10.0, -179.99, None, 7.0), (9, None, 10.0, 10.0, "#A", 7.0)]
    events = spark.createDataFrame(rows, "id long, t string, latitude float, longitude float, text string, prediction double").withColumn("time", F.to_timestamp("t"))
    members = incidents.incident_members(events)
    assert {r.id: r.incident_id for r in members.collect()} == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4}
    assert {r.incident_id: (r.events, r.hashtag) for r in incidents.incidents(events, members).collect()} == {0: (1, None), 1: (3, "#flood"), 4: (1, None)}


def test_neighbouring_places_are_not_sent_through_the_driver(spark):
    spots = spark.createDataFrame([(7.0, 0, 40.7, -73.9, n, 0, 0, 1, 2, 3) for n in (1, 2)],
                                  "prediction double, slot long, lat double, lon double, spot long, first long, last long, x long, y long, z long")
    links = spot_links(spots, 600_000_000, 5.0)
    assert [tuple(r) for r in links.collect()] == [(1, 2)]
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
