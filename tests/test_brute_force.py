"""Jobs without an oracle SQL statement, checked against brute force, exact
counts, round trips or held-out accuracy."""

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellpulse import jobs
from cellpulse.plans import accuracy
from tests import golden
from tests.oracle import spark_rows

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["small", "dirty"])
def folder(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


def _components(cells):
    """Union-find over a set of (lat, lng) cells with 8-neighbour adjacency."""
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for (a, b) in cells:
        for da in (-1, 0, 1):
            for db in (-1, 0, 1):
                n = (a + da, b + db)
                if n in parent:
                    ra, rb = find((a, b)), find(n)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for c in cells:
        groups[find(c)].append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


CLASSIC = re.compile(r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")


def _parse_time(v):
    if isinstance(v, bool) or v is None:
        return None
    s = str(v)
    if CLASSIC.match(s):
        return dt.datetime.strptime(s[4:], "%b %d %H:%M:%S %z %Y").astimezone(UTC).replace(tzinfo=None)
    if ISO.match(s):
        return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S.%fZ")
    if re.fullmatch(r"\d{1,15}", s):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(s))
    return None


def _num(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def brute_ingest(folder):
    t = pq.read_table(f"{folder}/status_feed.parquet").to_pylist()
    seen, best, bad, deletes = set(), {}, [], set()
    for r in t:
        k = (r["feed_partition"], r["feed_offset"])
        if k in seen:
            continue
        seen.add(k)
        try:
            doc = json.loads(r["value"]) if r["value"] is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            bad.append(k)
            continue
        if "delete" in doc or "limit" in doc:
            d = doc.get("delete")
            if isinstance(d, dict) and isinstance(d.get("status"), dict):
                i = d["status"].get("id")
                if isinstance(i, int) and not isinstance(i, bool):
                    deletes.add(i)
            continue
        i = doc.get("id")
        ts = _parse_time(doc.get("created_at"))
        if not isinstance(i, int) or isinstance(i, bool) or not -2**63 <= i < 2**63 or ts is None:
            bad.append(k)
            continue
        geo = doc.get("geo") if isinstance(doc.get("geo"), dict) else {}
        user = doc.get("user") if isinstance(doc.get("user"), dict) else {}
        rec = (r["received_at"].astimezone(UTC).replace(tzinfo=None), r["feed_partition"], r["feed_offset"])
        row = (i, ts, user.get("id"), _num(geo.get("lat")), _num(geo.get("lng")), doc.get("text"), doc.get("lang"), rec[0])
        if i not in best or rec < best[i][0]:
            best[i] = (rec, row)
    return {v[1] for v in best.values()}, set(bad), deletes


def test_ingest_matches_brute_force(spark, folder):
    want, bad, deletes = brute_ingest(folder)
    got = {tuple(r) for r in jobs.ingest_status_feed(spark, folder).collect()}
    assert got == want
    q = {(r.feed_partition, r.feed_offset) for r in jobs.feed_quarantine(spark, folder).collect()}
    assert q == bad
    kept = {r.post_id for r in jobs.apply_delete_notices(spark, folder).collect()}
    assert kept == {r[0] for r in want} - deletes


def test_approx_distinct_users_within_bounds(spark, folder):
    exact = {(r.day, r.cell_lat, r.cell_lng): (r.n_posts, r.n_users)
             for r in jobs.cell_daily_activity(spark, folder).collect()}
    approx = {(r.day, r.cell_lat, r.cell_lng): (r.n_posts, r.users_est)
              for r in jobs.approx_distinct_users_per_cell(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, (n, u) in exact.items():
        assert approx[k][0] == n
        assert abs(approx[k][1] - u) <= max(2, 0.05 * u)


def test_approx_hashtags_within_bounds(spark, folder):
    from cellpulse.operators.hashtags import hashtag_uses
    uses = hashtag_uses(jobs.posts(spark, folder)).groupBy(F.date_trunc("hour", "ts").alias("hour"), "hashtag").count()
    exact = defaultdict(dict)
    for r in uses.collect():
        exact[r.hour][r.hashtag] = r["count"]
    got = defaultdict(dict)
    for r in jobs.approx_popular_hashtags(spark, folder).collect():
        got[r.hour][r.hashtag] = r.n_est
    for hour, counts in exact.items():
        total = sum(counts.values())
        for tag, c in counts.items():
            if c >= 0.01 * total:
                assert tag in got[hour]
            if c < 0.005 * total:
                assert tag not in got[hour]
            if tag in got[hour]:
                assert c <= got[hour][tag] <= c + 0.005 * total


def _rank_ok(values, q, est):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < est)
    hi = sum(1 for v in values if v <= est)
    return est in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_arrival_quantiles_within_rank_error(spark, folder):
    s = jobs.st.dedupe_statuses(jobs.st.read_statuses(spark, f"{folder}/statuses.parquet"))
    delays = defaultdict(list)
    for r in s.select(F.date_trunc("hour", "created_at").alias("h"),
                      (F.unix_millis("received_at") - F.unix_millis("created_at")).alias("d")).collect():
        delays[r.h].append(r.d)
    for r in jobs.arrival_delay_quantiles(spark, folder).collect():
        v = delays[r.hour]
        assert r.n == len(v) and r.max_ms == max(v)
        for q, est in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert _rank_ok(v, q, est)


def test_buffer_quantiles_within_rank_error(spark, folder):
    ups = jobs.cell_summaries(spark, folder).filter("kind = 'update'").select(F.to_date("ts").alias("d"), "n")
    sizes = defaultdict(list)
    for r in ups.collect():
        sizes[r.d].append(r.n)
    for r in jobs.approx_buffer_size_quantiles(spark, folder).collect():
        v = sizes[r.day]
        assert r.n_updates == len(v) and r.max_n == max(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, q, est)


def test_feed_volume_counts_the_feed(spark, folder):
    msgs = jobs.cell_feed(spark, folder)
    per_hour = defaultdict(lambda: [0, 0, 0, 0])
    for r in msgs.collect():
        h = r.ts.replace(minute=0, second=0, microsecond=0)
        slot = {"update": 0, "tombstone": 1, "point": 2}[r.kind]
        per_hour[h][slot] += 1
        if r.channel == "tweets":
            per_hour[h][3] += len(r.payload.encode("utf-8"))
    vol = {r.hour: r for r in jobs.feed_volume_hourly(spark, folder).collect()}
    for h, (u, t, p, b) in per_hour.items():
        assert (vol[h].n_updates, vol[h].n_tombstones, vol[h].n_points, vol[h].tweets_bytes) == (u, t, p, b)
    suppressed = jobs.cell_summaries(spark, folder).filter("n > 0 AND avg_lat = 0.0 AND avg_lng = 0.0").count()
    assert sum(r.n_suppressed for r in vol.values()) == suppressed


def test_publish_once_even_when_retried(spark, folder):
    feed_rows = spark_rows(jobs.cell_feed(spark, folder).drop("batch_id"))
    published = spark_rows(jobs.publish_messages(spark, folder).drop("batch_id"))
    assert published == feed_rows


def test_enrich_posts_agrees_with_the_classifiers(spark, sf_small):
    e = {r.post_id: (r.topic, r.sentiment) for r in jobs.enrich_posts(spark, sf_small).collect()}
    t = {r.post_id: r.topic for r in jobs.classify_topic(spark, sf_small).collect()}
    s = {r.post_id: r.sentiment for r in jobs.classify_sentiment(spark, sf_small).collect()}
    assert e == {k: (t[k], s[k]) for k in t}


def test_keyword_rules(spark):
    # Made-up posts and keywords for the matching rules.
    rows = [(1, 0, 1.0, 1.0, "Goal! by #Goal"), (2, 0, 1.0, 1.0, "big  GAME tonight"), (3, 0, 1.0, 1.0, None),
            (4, 0, 1.0, 1.0, "goal")]
    df = golden.posts_df(spark, rows)
    kept = {r.post_id for r in jobs.filters.filter_keywords(df, [["#goal"], ["game", "big"]]).collect()}
    assert kept == {1, 2}
    assert jobs.filters.filter_keywords(df, []).count() == 4


def test_cell_hourly_rollup_matches_pandas(spark, folder):
    classified = jobs.classify_cells(spark, folder).toPandas()
    classified["hour"] = classified["ts"].dt.floor("h")
    want = {}
    for (hour, la, lg), g in classified.groupby(["hour", "cell_lat", "cell_lng"]):
        u = g[g.kind == "update"]
        counts = u.topic.value_counts()
        top = min(t for t, c in counts.items() if c == counts.max()) if len(u) else None
        want[(hour.to_pydatetime(), la, lg)] = (len(u), int((g.kind == "tombstone").sum()),
                                                 round(u.n.mean(), 9) if len(u) else None,
                                                 int(u.n.max()) if len(u) else None, top)
    got = {(r.hour, r.cell_lat, r.cell_lng): (r.n_updates, r.n_tombstones,
                                              round(r.mean_n, 9) if r.mean_n is not None else None, r.max_n,
                                              r.dominant_topic)
           for r in jobs.cell_hourly_rollup(spark, folder).collect()}
    assert got == want
