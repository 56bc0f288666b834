"""Reports and lookups against plain Python versions over small random rows
with ties, copies and nulls.  All rows are made up for the tests."""

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict
from statistics import median

import pytest

from tidewater.operators.journeys import earliest_arrivals
from tidewater.operators.relational import latest_before
from tidewater.plans import call_audit, call_patterns, feeds, orders, returns, segments
from tidewater.session import load

UTC = dt.timezone.utc
MONDAY = dt.datetime(2025, 9, 1, tzinfo=UTC)
DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)


def rows_of(df, digits=6):
    plain = lambda v: round(v, digits) if isinstance(v, float) else v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) else v
    return Counter(tuple(map(plain, r)) for r in df.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_return_rates(spark, seed):
    rng = random.Random(seed)

    def some(n, ids):
        rows = [(rng.randrange(ids), rng.choice([None, *[MONDAY + rng.randrange(30) * DAY - dt.timedelta(microseconds=k) for k in (0, 1)]]),
                 rng.choice([None, "US", " us ", "de", ""]), rng.choice([None, 1.5, 2.0, -3.0])) for _ in range(n)]
        return rows + rows[::4]

    sales, back = some(60, 30), some(50, 40)
    schema = "order_id bigint, dt timestamp, country string, amount double"
    first = {}
    for row in sorted(sales, key=lambda r: [(v is None, 0 if v is None else v) for v in r[1:]]):
        first.setdefault(row[0], row)
    returned = defaultdict(list)
    for row in set(back):
        returned[row[0]].append(row[3] or 0)
    groups = defaultdict(list)
    for key, when, country, amount in first.values():
        if when is not None:
            monday = (when - dt.timedelta(days=when.weekday())).date()
            groups[monday, None if country is None else country.strip(" ").upper()].append((amount or 0, returned.get(key)))
    expected = Counter({(*key, len(g), sum(r is not None for _, r in g), float(sum(a for a, _ in g)), float(sum(sum(r or []) for _, r in g)),
                         round(sum(r is not None for _, r in g) / len(g), 6)): 1 for key, g in groups.items()})
    found = returns.return_rates(spark.createDataFrame(sales, schema).repartition(3), spark.createDataFrame(back, schema).repartition(3))
    assert rows_of(found) == expected


def test_reports_on_orders_without_rows(spark):
    none = spark.createDataFrame([], "order_id bigint, dt timestamp, country string, amount double")
    assert returns.return_rates(none, none).isEmpty()
    assert returns.due_returns(none, none, dt.date(2025, 9, 15)).isEmpty()


def test_due_returns_by_hand(spark):
    # Two weeks of sales; a quarter of the first came back a week later, so a quarter of the second is due.
    schema = "order_id bigint, dt timestamp, country string, amount double"
    sales = [(1, MONDAY, "US", 80.0), (2, MONDAY + 7 * DAY, "US", 40.0), (3, MONDAY + 7 * DAY, None, 20.0), (4, MONDAY + 14 * DAY, "US", 9.0)]
    back = [(1, MONDAY + 8 * DAY, "DE", 20.0), (2, MONDAY + 15 * DAY, "US", 40.0)]
    found = returns.due_returns(spark.createDataFrame(sales, schema), spark.createDataFrame(back, schema), dt.date(2025, 9, 15))
    assert rows_of(found) == Counter([(MONDAY.date(), "US", 80.0, 20.0, 0.0), ((MONDAY + 7 * DAY).date(), "US", 40.0, 0.0, 10.0),
                                      ((MONDAY + 7 * DAY).date(), None, 20.0, 0.0, 5.0)])


@pytest.mark.parametrize("seed", [1, 2])
def test_repeat_callers(spark, seed):
    rng = random.Random(seed)
    calls = [(rng.choice([" 1 Oak St", "1 OAK ST ", "2 Élm", "2 éLM", "3 Fir", "", " ", None]),
              rng.choice([None, MONDAY + rng.randrange(5) * DAY + rng.choice([0, 0, 1, 23]) * HOUR - rng.randrange(2) * dt.timedelta(microseconds=1)]))
             for _ in range(60)]
    times = defaultdict(list)
    for address, when in calls:
        if when is not None and address is not None and address.strip(" "):
            times[address.strip(" ").lower()].append(when)
    expected = Counter()
    for address, at in times.items():
        most, start = max((sum(t <= u < t + DAY for u in at), -t.timestamp()) for t in at)
        if most > 1:
            expected[address, len(at), most, min(t for t in at if sum(t <= u < t + DAY for u in at) == most)] += 1
    assert rows_of(call_patterns.repeat_callers(spark.createDataFrame(calls, "address string, call_date_time timestamp"))) == expected


def test_spikes_compare_with_hours_that_had_no_calls(spark):
    rng = random.Random(3)
    calls = [(rng.choice(["a", "b", None, *map(str, range(90))]), rng.choice(["Theft", " theft ", "Noise", None]),
              rng.choice([None, MONDAY + rng.randrange(12) * DAY + rng.randrange(2) * HOUR])) for _ in range(500)]
    calls += [(f"x{k}", "noise", MONDAY + 9 * DAY + dt.timedelta(minutes=k)) for k in range(40)]
    ids = defaultdict(set)
    for crime_id, kind, when in calls:
        if None not in (crime_id, kind, when):
            ids[when.replace(minute=0), kind.strip(" ").lower()].add(crime_id)
    first, expected = min(when for when, _ in ids), Counter()
    for (when, kind), found in ids.items():
        mean = sum(len(ids.get((when - k * DAY, kind), ())) for k in range(1, 8)) / 7
        if when >= first + 7 * DAY:
            expected[when, kind, len(found), round(mean, 6), len(found) > mean + 3 * max(mean, 1) ** 0.5] += 1
    found = call_patterns.call_spikes(spark.createDataFrame(calls, "crime_id string, original_crime_type_name string, call_date_time timestamp"))
    assert rows_of(found) == expected and any(row[-1] for row in expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_trips_start_at_the_last_distinct_arrival(spark, seed):
    rng = random.Random(seed)
    day = 86_400_000
    rows = [(rng.choice(["red", "blue", "Red"]), rng.choice(["RL001", "BL001", "RL1"]), rng.randrange(12) * day // 3 + rng.randrange(2), rng.randrange(3),
             rng.choice([None, 0, 1, 2]), rng.choice([None, "a"]), rng.randrange(3)) for _ in range(150)]
    rows += rows[::5]
    valid = [r for r in rows if (r[0], r[1]) in {("red", "RL001"), ("blue", "BL001")}]
    trips = set()
    for line, train, at, station, before, side, _ in valid:
        earlier = [r for r in valid if r[:2] == (line, train) and r[2] < at]
        if before is not None and side is not None and earlier:
            start = max(r[2] for r in earlier)
            if any(r[2] == start and r[3] == before for r in earlier):
                trips.add((line, before, station, at, start))
    lengths = defaultdict(list)
    for line, a, b, end, start in trips:
        lengths[line, a, b].append((end - start) / 1000)
    expected = Counter({(*k, len(v), round(sum(v) / len(v), 6), round(median(v), 6), round(max(v), 6)): 1 for k, v in lengths.items()})
    schema = "line string, train_id string, key_ts bigint, station_id int, prev_station_id int, prev_direction string, train_status int"
    assert rows_of(segments.travel_times(segments.train_trips(spark.createDataFrame(rows, schema).repartition(3)))) == expected


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_inventory_finds_gaps_across_blocks(spark, block):
    rng = random.Random(block)
    rows, expected = [], Counter()
    for feed, topic, partition in [("a", "t", 0), ("a", "t", 1), ("a", "T", 0), ("b", "t", 0)]:
        offsets = sorted(rng.sample(range(5, 60), rng.choice([1, 20, 50])))
        jumps = [b - a - 1 for a, b in zip(offsets, offsets[1:]) if b > a + 1]
        rows += [(feed, topic, partition, o, MONDAY + (o % 7) * HOUR) for o in offsets]
        expected[feed, topic, partition, len(offsets), offsets[0], offsets[-1], sum(jumps), len(jumps), MONDAY + max(o % 7 for o in offsets) * HOUR] += 1
    found = feeds.inventory(spark.createDataFrame(rows, "feed string, topic string, partition int, offset bigint, at timestamp"), block)
    assert rows_of(found) == expected


def test_absent_feeds_are_named(spark):
    some = spark.range(1)
    feeds.require_messages({"calls": some})
    with pytest.raises(RuntimeError, match="calls, weather$"):
        feeds.require_messages({"calls": some.limit(0), "arrivals": some, "weather": some.limit(0)})


def test_export_differences_count_copies(spark):
    at = dt.datetime(2025, 9, 7, tzinfo=UTC)
    staged = [("sales", k, at + DAY * (k % 3)) for k in (1, 1, 2, 3, 4)] + [("returns", 1, at)]
    target = [("sales", k, at + DAY * (k % 3)) for k in (1, 2, 2, 2, 4, 9)] + [("sales", 5, at - dt.timedelta(microseconds=1)), ("returns", 1, at)]
    schema = "extract string, order_id bigint, dt timestamp"
    found = orders.export_differences(spark.createDataFrame(staged, schema), spark.createDataFrame(target, schema), "2025-09-15")
    in_stage, in_target = Counter(staged), Counter(t for t in target if t[2] >= at)
    assert rows_of(found) == Counter({(*k, in_stage[k], in_target[k]): 1 for k in in_stage | in_target if in_stage[k] != in_target[k]})


@pytest.mark.parametrize("span, sign", [(1, 1), (5, 1), (5, -1), (1000, -1)])
def test_latest_event_before_each_point(spark, span, sign):
    rng = random.Random(span + sign)
    points = [(rng.choice("pqr"), sign * rng.randrange(40), k) for k in range(60)]
    events = [(rng.choice("pq"), sign * rng.randrange(40), k, rng.choice([None, k])) for k in range(15)]
    found = latest_before(spark.createDataFrame(points, "g string, t bigint, k int").repartition(3),
                          spark.createDataFrame(events, "g string, t bigint, place int, v int"), "t", "v", "seen", span, ["g"], ["place"])
    expected = Counter()
    for g, t, k in points:
        earlier = [(u, place, v) for h, u, place, v in events if h == g and u <= t]
        expected[g, t, k, max(earlier, key=lambda e: e[:2])[2] if earlier else None] += 1
    assert rows_of(found) == expected


def test_fields_of_call_messages_by_kind(spark):
    texts = ['{"crime_id":"1","priority":2,"call_date_time":"2025-09-01T10:00:00.000"}', '{"crime_id":1,"crime_id":null,"Priority":"x"}',
             "{}", '{"call_date_time":"2025-13-01T10:00:00.000","a.b":{"c":"d"}}', '{"crime_id":"cut off', "[]", None]
    rows = [("t", 0, k, MONDAY + k * HOUR, None if text is None else text.encode()) for k, text in enumerate(texts)]
    feed = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    found = {r.field: tuple(r)[1:7] for r in call_audit.field_drift(feed).collect()}
    assert len(found) == 17
    expected = {"crime_id": (True, 1, 1, 0, 2, 0), "priority": (False, 0, 0, 1, 3, 0), "Priority": (False, 1, 0, 0, 3, 0),
                "a.b": (False, 0, 0, 1, 3, 0), "call_date_time": (True, 2, 0, 0, 2, 1), "city": (True, 0, 0, 0, 4, 0)}
    assert {name: found[name] for name in expected} == expected
    assert {tuple(r)[1:7] for r in call_audit.field_drift(feed.limit(0)).collect()} == {(True, 0, 0, 0, 0, 0)}


def test_published_counts_are_corrected_once(spark):
    calls = [("Theft", "ARR", MONDAY + dt.timedelta(minutes=k)) for k in (1, 2, 2)] + [
        (None, "ARR", MONDAY), ("Theft", None, MONDAY), ("Theft", "??", MONDAY), ("Theft", "ARR", MONDAY + 3 * HOUR)]
    decoded = spark.createDataFrame(calls, "original_crime_type_name string, disposition string, call_date_time timestamp")
    codes = spark.createDataFrame([("ARR", "Arrest")], "disposition_code string, description string")
    published = call_audit.published_counts(f"{tempfile.mkdtemp(prefix='tidewater-test-')}/counts")
    hour = ("2025-09-01 00:00:00", "2025-09-01 01:00:00")
    published.writer()(spark.createDataFrame([(*hour, "Theft", "ARR", 1)], published.schema), 0)
    corrected = call_audit.correct_published_counts(decoded, codes, published)
    assert rows_of(corrected) == Counter([(*hour, "Theft", "ARR", 1, 2), (*hour, None, "ARR", 0, 1)])
    assert rows_of(published.read(spark)) == Counter([(*hour, "Theft", "ARR", 2), (*hour, None, "ARR", 1)])
    assert call_audit.correct_published_counts(decoded, codes, published).isEmpty()


def first_arrivals(trips, depart):
    """Earliest arrival per ordered pair of stations, taking the trips in the order of their starts."""
    found = {}
    for origin in {t[0] for t in trips}:
        at = {origin: depart}
        for a, b, start, end in sorted(trips, key=lambda t: t[2]):
            if at.get(a, start + 1) <= start:
                at[b] = min(at.get(b, end), end)
        found |= {(origin, b): end for b, end in at.items() if b != origin}
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_earliest_arrivals_over_random_trips(spark, seed):
    rng = random.Random(seed)
    hour = 3_600_000
    trips = []
    for _ in range(150):
        start = rng.choice([rng.randrange(20 * hour), rng.randrange(20) * hour])
        trips.append((rng.randrange(9), rng.randrange(9), start, start + rng.choice([1, hour // 4, hour, 5 * hour])))
    frame = spark.createDataFrame(trips + trips[::4], "from_station_id int, to_station_id int, started_at bigint, ended_at bigint")
    for depart in (0, 5 * hour, 5 * hour + 1, 30 * hour):
        found = earliest_arrivals(frame, depart).collect()
        assert Counter((r.origin, r.station, r.arrives_at) for r in found) == Counter(
            (*pair, end) for pair, end in first_arrivals(trips, depart).items())


def test_earliest_arrivals_of_the_feed(spark, sf0001):
    trips = segments.train_trips(load(spark, sf0001, "train_arrivals")).filter("in_service")
    rows = [tuple(r) for r in trips.select("from_station_id", "to_station_id", "started_at", "ended_at").collect()]
    expected = first_arrivals(rows, int(segments.MORNING_PEAK.timestamp()) * 1000)
    found = segments.earliest_arrivals(spark, sf0001).collect()
    assert expected and {(a, b): round(at.replace(tzinfo=UTC).timestamp() * 1000) for a, b, at in found} == expected
    assert len(found) == len(expected)
