import datetime as dt
import random

from loglens.operators.silences import service_silences
from tests.builders import AS_OF, at, log, logs_df

DAY = 24 * 60


def plain_silences(rows, as_of, missed=10):
    """The same rule, gap by gap, over (service, ts) pairs."""
    found = {}
    for service in {s for s, _ in rows}:
        times = [t for s, t in rows if s == service and t <= as_of]
        distinct = sorted(set(times))
        for seen, after in zip(distinct, distinct[1:] + [None]):
            usual = sum(seen - dt.timedelta(days=1) < t <= seen for t in times)
            if ((after or as_of) - seen) * usual >= missed * dt.timedelta(days=1):
                found[service, seen] = after, usual
    return found


def found_silences(spark, rows, **options):
    out = service_silences(logs_df(spark, [log(t, s) for s, t in rows]), AS_OF, **options).collect()
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    assert all(abs(r.expected_rows - ((r.resumed_at or AS_OF.astimezone().replace(tzinfo=None)) - r.last_seen).total_seconds() * r.usual_rows / 86400) < 1e-6 for r in out)
    return {(r.service, utc(r.last_seen)): (utc(r.resumed_at), r.usual_rows) for r in out}


def test_an_hour_counts_and_59_minutes_do_not(spark):
    pace = [DAY * i / 240 for i in range(240)]  # 240 rows in the day that ends with the last of them
    hour = [("hour", at(60 + m)) for m in pace]
    less = [("less", at(59 + m)) for m in pace]
    assert found_silences(spark, hour + less) == {("hour", at(60)): (None, 240)}


def test_equals_plain_rule(spark):
    rng = random.Random(7)
    rows = []
    for service, n in (("busy", 900), ("quiet", 60), ("SVC", 25)):
        times = [rng.choice([rng.uniform(0, 4 * DAY), rng.uniform(2.2 * DAY, 2.4 * DAY)]) for _ in range(n)]
        rows += [(service, at(round(m * 4) / 4)) for m in times if not 1.1 * DAY < m < 1.5 * DAY]
    rows += rows[:200] + [("busy", at(-30)), ("once", at(3 * DAY))]  # repeated rows, a future row, a single row
    expected = plain_silences(rows, AS_OF)
    assert len(expected) > 3
    assert found_silences(spark, rows) == expected
    assert found_silences(spark, rows, missed=3) == plain_silences(rows, AS_OF, 3)


def test_no_logs(spark):
    assert found_silences(spark, []) == {}
