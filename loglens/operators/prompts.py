"""Analysis requests: one prompt per incident, built with Spark string functions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.times import utc_wall_clock
from loglens.operators.evidence import error_digest_text

ANALYSIS_FIELDS = ("summary", "root_cause", "mitigation_steps", "confidence", "debugging_queries")

DEFAULT_TEMPLATE = "\n".join([
    "You are assisting an on-call engineer with a production incident.",
    "",
    "Incident facts:",
    "- Service: {service}",
    "- Severity: {severity}",
    "- Anomaly type: {anomaly_type}",
    "- Window: {window}",
    "- Error count: {error_count}",
    "- Error rate now: {current_rate}",
    "- Error rate before: {baseline_rate}",
    "",
    "Most frequent errors:",
    "{digest}",
    "",
    "Latency: {latency}",
    "",
    "Reply with one JSON object and nothing else, with these keys:",
    '"summary" (string), "root_cause" (string), "mitigation_steps" (array of strings),',
    '"confidence" (number from 0 to 1) and "debugging_queries" (array of SQL strings).',
])


def _utc_text(col):
    return F.date_format(utc_wall_clock(col), "yyyy-MM-dd HH:mm:ss'Z'")


def _pct(col):
    return F.format_string("%.1f%%", col * F.lit(100.0))


def render_prompts(incidents: DataFrame, evidence: DataFrame, template: str | None = None) -> DataFrame:
    """Join incident facts with their evidence and fill the prompt template.

    Log text inside the prompt is untrusted input; the reply's debugging queries are
    stored as text and never executed.
    """
    tpl = template or DEFAULT_TEMPLATE
    facts = incidents.select("id", "service", "severity", "anomaly_type", "start_ts", "end_ts",
                             "error_count", "current_rate", "baseline_rate")
    ev = evidence.select("id", "top_errors", "latency")
    rows = facts.join(ev, "id", "left")
    window = F.concat(_utc_text(F.col("start_ts")), F.lit(" to "),
                      F.coalesce(_utc_text(F.col("end_ts")), F.lit("ongoing")))
    lat = F.col("latency")
    latency = F.when(lat.isNull() | (lat["p95"] == 0) & (lat["avg_latency"] == 0), F.lit("N/A")).otherwise(
        F.format_string("mean %.0f ms, p50 %d ms, p95 %d ms, p99 %d ms",
                        lat["avg_latency"], lat["p50"], lat["p95"], lat["p99"]))
    digest = F.coalesce(error_digest_text(F.col("top_errors")), F.lit(""))
    values = {
        "service": F.col("service"), "severity": F.col("severity"), "anomaly_type": F.col("anomaly_type"),
        "window": window, "error_count": F.col("error_count").cast("string"),
        "current_rate": _pct(F.col("current_rate")), "baseline_rate": _pct(F.col("baseline_rate")),
        "digest": F.when(digest == "", F.lit("  (none)")).otherwise(digest), "latency": latency,
    }
    return rows.select("id", fill_template(tpl, values).alias("prompt"))


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """The template with ``{name}`` replaced by each value, null by nothing.

    It is cut at its placeholders, so braces in the values themselves are never filled in.
    """
    parts = re.split("{(" + "|".join(values) + ")}", template)
    return F.concat(*[F.coalesce(values[part], F.lit("")) if i % 2 else F.lit(part) for i, part in enumerate(parts)])
