"""Crowds and hotspot tracks of whole small tables, against plain Python."""

from collections import defaultdict
from math import floor

import pytest

from cellpulse import jobs
from cellpulse.operators import classify
from tests.oracle import duck, spark_rows

AROUND = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1)]


def located_posts(path):
    """(ms, post_id, user_id, cell, text) of each located post, oldest first."""
    one = "SELECT DISTINCT post_id, user_id, epoch_us(created_at) // 1000 AS ms, lat, lng, text FROM"
    rows = duck(path).sql(f"SELECT ms, post_id, user_id, lat, lng, text FROM ({one} statuses UNION ALL {one} crowd_posts) "
                          "WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180").fetchall()
    return sorted((ms, i, user, (floor(lat * 1e4), floor(lng * 1e4)), text) for ms, i, user, lat, lng, text in set(rows))


class Groups:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        while self.parent.setdefault(x, x) != x:
            x = self.parent[x]
        return x

    def join(self, a, b):
        self.parent[self.find(a)] = self.find(b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_crowd_events_equal_brute_force(spark, sf_small, folder):
    path = sf_small.replace("sf0.001", folder)
    posts, groups, last = located_posts(path), Groups(), {}
    for i, (ms, _, _, (lat, lng), _) in enumerate(posts):
        groups.find(i)
        for a, b in AROUND:
            if ms - posts[last.get((lat + a, lng + b), i)][0] < 6000:
                groups.join(i, last.get((lat + a, lng + b), i))
        last[lat, lng] = i
    crowds = defaultdict(list)
    for i, post in enumerate(posts):
        crowds[groups.find(i)].append(post)
    texts, sizes = [], {}
    for key, crowd in crowds.items():
        start = crowd[0][0]
        cell = min(c for ms, _, _, c, _ in crowd if ms == start)
        sizes[key] = (start, *cell, crowd[-1][0], len(crowd), len({p[2] for p in crowd}), len({p[3] for p in crowd}))
        texts.append((key, "".join(f" {p[4] or ''}" for p in reversed(crowd))))
    m = jobs.models(spark, path)
    summaries = spark.createDataFrame(texts, "post_id long, text string").selectExpr(
        "'update' AS kind", "0L AS cell_lat", "0L AS cell_lng", "timestamp_millis(0) AS ts", "post_id", "text")
    labels = classify.classify_cells(summaries, m.topic, m.sentiment).collect()
    want = sorted((*sizes[r.post_id], r.topic, r.sentiment) for r in labels)
    found = jobs.crowd_events(spark, path).selectExpr(
        "unix_millis(start_ts)", "start_cell_lat", "start_cell_lng", "unix_millis(end_ts)", "n_posts", "n_users", "n_cells", "topic", "sentiment")
    assert sorted(map(tuple, found.collect())) == want
    assert sum(w[4] for w in want) == len(posts)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hotspot_tracks_equal_brute_force(spark, sf_small, folder):
    path = sf_small.replace("sf0.001", folder)
    live = defaultdict(set)
    for ms, _, _, cell, _ in located_posts(path):
        for end in range((ms // 2000 + 1) * 2000, ms + 6001, 2000):
            live[end].add(cell)
    tracks, want = {}, []
    for end in sorted(live):
        groups = Groups()
        for lat, lng in live[end]:
            for a, b in AROUND:
                if (lat + a, lng + b) in live[end]:
                    groups.join((lat, lng), (lat + a, lng + b))
        hotspots = defaultdict(set)
        for cell in live[end]:
            hotspots[groups.find(cell)].add(cell)
        tracks[end] = {}
        for cells in hotspots.values():
            hub, near = min(cells), {(lat + a, lng + b) for lat, lng in cells for a, b in AROUND}
            before = min(((-len(old), old_hub) for old_hub, (old, _) in tracks.get(end - 2000, {}).items() if old & near), default=(0, None))[1]
            start = tracks[end - 2000][before][1] if before else (end, *hub)
            tracks[end][hub] = cells, start
            want.append((end, *hub, len(cells), *(before or (None, None)), *start))
    found = jobs.hotspot_tracks(spark, path).selectExpr(
        "unix_millis(window_end) AS e", "hub_lat", "hub_lng", "size", "prev_hub_lat", "prev_hub_lng", "unix_millis(track_start) AS s",
        "start_hub_lat", "start_hub_lng")
    assert sorted(spark_rows(found).elements(), key=str) == sorted(want, key=str)
