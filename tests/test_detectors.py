import pytest
from pyspark.sql import functions as F

from loglens.operators import anomalies as an
from loglens.operators import detectors
from tests.builders import AS_OF, at, log, logs_df, window_load

# (recent errors, recent rows, baseline errors, baseline rows, live fires, strict fires)
SPIKE_CASES = [
    (2, 2, None, None, False, False),
    (3, 150, None, None, True, False),
    (3, 151, None, None, False, False),
    (5, 1000, None, None, False, True),
    (3, 1000, 0, 100, True, False),
    (4, 20, 10, 100, True, False),
    (3, 20, 10, 100, False, False),
    (6, 20, 10, 100, True, False),
    (5, 10, 5, 100, True, True),
    (10, 10, 60, 100, False, False),
]


@pytest.mark.parametrize("re_,rr,be,br,live,strict", SPIKE_CASES)
def test_spike_thresholds(spark, re_, rr, be, br, live, strict):
    logs = logs_df(spark, window_load(re_, rr, be, br))
    assert (detectors.error_spikes(logs, AS_OF, "live").count() == 1) == live
    assert (detectors.error_spikes(logs, AS_OF, "strict").count() == 1) == strict


def test_window_edges_and_future_rows(spark):
    rows = [log(at(5), severity="ERROR"), log(at(60), severity="ERROR"), log(at(0), severity="ERROR"),
            log(at(-3), severity="ERROR"), log(at(61), severity="ERROR")]
    labelled = detectors.window_rows(logs_df(spark, rows), AS_OF).select("window").collect()
    assert sorted(r.window for r in labelled) == ["baseline", "recent"]


def test_uncapped_counts_future_rows(spark):
    rows = window_load(2, 20) + [log(at(-10), severity="ERROR")]
    logs = logs_df(spark, rows)
    assert detectors.error_spikes(logs, AS_OF, cap=True).count() == 0
    fired = detectors.error_spikes(logs, AS_OF, cap=False).first()
    assert fired.error_count == 3 and fired.total_requests == 21


def test_only_exact_error_level_counts(spark):
    rows = [log(at(1), severity=s) for s in ("ERROR", "error", " ERROR", "Error", None)]
    stats = detectors.recent_error_stats(logs_df(spark, rows), AS_OF).first()
    assert (stats.total_requests, stats.error_count) == (5, 1)


def test_latency_regression_edges(spark):
    fast = [log(at(4 - i * 0.3), latency_ms=200) for i in range(10)]
    assert detectors.latency_regressions(logs_df(spark, fast), AS_OF).first().baseline_p95 == 0
    slower = [log(at(4 - i * 0.3), latency_ms=199) for i in range(10)]
    assert detectors.latency_regressions(logs_df(spark, slower), AS_OF).count() == 0
    nine = [log(at(4 - i * 0.3), latency_ms=9000) for i in range(9)] + [log(at(0.1), latency_ms=None)]
    assert detectors.latency_regressions(logs_df(spark, nine), AS_OF).count() == 0


def test_novel_signature_rules(spark):
    recent = [log(at(2 + i), service="a", severity="ERROR", message=f"disk {i} full") for i in range(3)]
    elsewhere = [log(at(100), service="b", severity="ERROR", message="disk 9 full")]
    as_info = [log(at(100), service="a", severity="INFO", message="disk 9 full")]
    too_old = [log(at(60 * 25), service="a", severity="ERROR", message="disk 9 full")]
    assert detectors.novel_signatures(logs_df(spark, recent + elsewhere + as_info + too_old), AS_OF).count() == 1
    known = [log(at(100), service="a", severity="ERROR", message="disk 1 full")]
    assert detectors.novel_signatures(logs_df(spark, recent + known), AS_OF).count() == 0
    assert detectors.novel_signatures(logs_df(spark, recent[:2]), AS_OF).count() == 0


def test_severity_grades(spark):
    rows = [("ERROR_SPIKE", r, None) for r in (0.5, 0.2, 0.19)] + [("LATENCY_SPIKE", 0.0, p) for p in (10000, 5000, 4999, None)]
    rows.append(("NOVEL_SIGNATURE", 0.0, None))
    df = spark.createDataFrame(rows, "anomaly_type string, current_error_rate double, current_p95 long")
    got = [r.severity for r in an.add_severity(df).collect()]
    assert got == ["CRITICAL", "WARNING", "INFO", "CRITICAL", "WARNING", "INFO", "INFO", "WARNING"]


def test_combined_schema_defaults(spark):
    rows = window_load(5, 10) + [log(at(4 - i * 0.3), latency_ms=9000) for i in range(10)]
    combined = an.detect_anomalies(logs_df(spark, rows), AS_OF)
    by_type = {r.anomaly_type: r for r in combined.collect()}
    lat = by_type["LATENCY_SPIKE"]
    assert lat.window_end is None and lat.error_count == 0 and lat.current_error_rate == 0.0
    assert by_type["ERROR_SPIKE"].current_p95 is None
