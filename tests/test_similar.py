"""Similar past incidents against comparing every pair."""

import datetime as dt
import random

from loglens import schemas
from loglens.operators.similar import similar_past_incidents
from tests.builders import AS_OF, log, logs_df

KINDS = ["disk full", "timeout", "bad token", "out of memory", "no route"]


def build(spark, seed, n, services=("a", "b")):
    rng = random.Random(seed)
    minute = lambda m: AS_OF + dt.timedelta(minutes=m)
    incidents, logs = [], []
    for i in range(n):
        service, start = rng.choice(services), rng.randrange(0, 400, 2)
        summary = rng.choice(["cause", "cause", None, ""])
        incidents.append((f"i{i:03d}", "OPEN", "INFO", service, minute(start), minute(start + rng.choice([0, 1, 6])), [service], 1, 0.0, 0.5, "ERROR_SPIKE", "COMPLETED",
                          summary, f"root {i}", [f"step {i}"], 0.5, AS_OF, AS_OF, None, None))
    for m in range(410):
        for service in services:
            logs += [log(minute(m), service=service, severity=rng.choice(["ERROR", "ERROR", "INFO"]), message=f"{rng.choice(KINDS)} {rng.randrange(99)}")
                     for _ in range(rng.choice([0, 0, 1]))]
    return incidents, logs, spark.createDataFrame(incidents, schemas.INCIDENT_SCHEMA), logs_df(spark, logs)


def plain(incidents, logs, k):
    level, message = schemas.LOG_COLUMNS.index("severity"), schemas.LOG_COLUMNS.index("message")
    held = {i[0]: {x[message].rsplit(" ", 1)[0] for x in logs if x[1] == i[3] and x[level] == "ERROR" and i[4] <= x[0] <= i[5]} for i in incidents}
    out = []
    for a in incidents:
        found = []
        for b in incidents:
            both = len(held[a[0]] & held[b[0]])
            if a[3] == b[3] and b[5] < a[4] and b[12] and both:
                found.append((-both / len(held[a[0]] | held[b[0]]), -b[4].timestamp(), b[0], both, b))
        out += [(a[0], rank, b[0], -s, both, b[12], b[13], b[14]) for rank, (s, _, _, both, b) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def test_equals_comparing_every_pair(spark):
    for seed, k in ((1, 3), (2, 5)):
        incidents, logs, frame, log_frame = build(spark, seed, 120)
        expected = plain(incidents, logs, k)
        assert len(expected) > 90
        assert sorted(tuple(r) for r in similar_past_incidents(frame, log_frame, k).collect()) == expected


def test_no_incidents_and_no_logs(spark):
    _, _, frame, log_frame = build(spark, 3, 5)
    assert similar_past_incidents(frame.limit(0), log_frame).collect() == []
    assert similar_past_incidents(frame, log_frame.limit(0)).collect() == []
