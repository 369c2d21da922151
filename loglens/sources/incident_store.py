"""Append-only incident store.

Parquet has no in-place update, so each run appends batches to two tables in one folder:

* ``documents``: incident records as first created. An id is inserted only when it is
  not stored yet, so the first write wins and replays insert nothing;
* ``outcomes``: analysis outcomes. The current state of an incident is derived from its
  document and its latest outcomes (see ``loglens.operators.analysis.apply_outcomes``).

``compact`` folds both into a snapshot with one current document per incident, so that reads
need not go through the whole history. A snapshot lists the batches that it holds, and that list is written last: its
success marker switches readers over at once. Until then, and if the run breaks off, they read as before.

A store may start from existing documents (``seed``), e.g. an exported incident table.
One writer at a time is assumed; readers deduplicate ids so repeated appends are harmless.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens import schemas
from loglens.operators import analysis, incidents
from loglens.sources.storage import folder_names, path_exists

TABLES = ("documents", "outcomes")
FOLDED = "source string, batch string"


def _as_record(df: DataFrame) -> DataFrame:
    cols = []
    for field in schemas.INCIDENT_RECORD_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


@dataclass(frozen=True)
class View:
    """What a read goes through: the newest finished snapshot, if any, and the batches that it lacks.

    ``folded`` are the batches that the snapshot holds, as far as they still exist.
    """

    snapshot: str | None
    batches: dict[str, list[str]]
    folded: list[tuple[str, str]]


class IncidentStore:
    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    @property
    def documents_path(self) -> str:
        return f"{self.root}/documents"

    @property
    def outcomes_path(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def snapshots_path(self) -> str:
        return f"{self.root}/snapshots"

    def _view(self) -> View:
        names = folder_names(self.spark, self.snapshots_path)
        newest = next((n for n in reversed(names) if path_exists(self.spark, f"{self.snapshots_path}/{n}/folded/_SUCCESS")), None)
        snapshot, held = None, set()
        if newest is not None:
            snapshot = f"{self.snapshots_path}/{newest}"
            held = {tuple(r) for r in self.spark.read.schema(FOLDED).parquet(f"{snapshot}/folded").collect()}  # one row per earlier run
        stored = [(t, b) for t in TABLES for b in folder_names(self.spark, f"{self.root}/{t}")]
        return View(snapshot, {t: [b for table, b in stored if table == t and (t, b) not in held] for t in TABLES}, [x for x in stored if x in held])

    def _appended(self, view: View, table: str, schema) -> DataFrame:
        """The rows of a table's batches that no snapshot holds."""
        paths = [f"{self.root}/{table}/{b}" for b in view.batches[table]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def created(self) -> DataFrame:
        """Incidents created since the last compaction."""
        return self._appended(self._view(), "documents", schemas.INCIDENT_RECORD_SCHEMA)

    def _documents(self, view: View) -> DataFrame:
        parts = [self._appended(view, "documents", schemas.INCIDENT_RECORD_SCHEMA).withColumn("_order", F.lit(1))]
        if self.seed is not None:
            parts.insert(0, _as_record(self.seed).withColumn("_order", F.lit(0)))
        docs = parts[0]
        for more in parts[1:]:
            docs = docs.unionByName(more)
        w = Window.partitionBy("id").orderBy("_order", F.asc_nulls_last("created_at"))
        docs = docs.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "_order")
        if view.snapshot is None:
            return docs
        compacted = self.spark.read.schema(schemas.INCIDENT_RECORD_SCHEMA).parquet(f"{view.snapshot}/documents")
        if self.seed is None and not view.batches["documents"]:
            return compacted
        return compacted.unionByName(docs.join(compacted.select("id"), "id", "left_anti").select(*compacted.columns))

    def documents(self, with_extras: bool = False) -> DataFrame:
        """One document per id; the earliest write wins. Outcomes show only as far as a snapshot holds them."""
        docs = self._documents(self._view())
        return docs if with_extras else docs.select(*schemas.INCIDENT_COLUMNS)

    def ids(self) -> DataFrame:
        """Every stored id (possibly repeated); enough for existence checks, no deduplication shuffle."""
        view = self._view()
        out = self._appended(view, "documents", schemas.INCIDENT_RECORD_SCHEMA).select("id")
        if self.seed is not None:
            out = out.unionByName(self.seed.select("id"))
        if view.snapshot is not None:
            out = out.unionByName(self.spark.read.schema(schemas.INCIDENT_RECORD_SCHEMA).parquet(f"{view.snapshot}/documents").select("id"))
        return out

    def insert_new(self, records: DataFrame) -> DataFrame:
        """Append records whose id is not stored yet; returns the rows written."""
        new = incidents.create_incidents(_as_record(records), self.ids())
        batch = f"{self.documents_path}/batch={uuid.uuid4().hex}"
        new.write.mode("append").parquet(batch)
        return self.spark.read.schema(schemas.INCIDENT_RECORD_SCHEMA).parquet(batch)

    def _outcomes(self, view: View) -> DataFrame:
        """New outcomes, and the latest older ones of the same incidents, which may still be the latest of all."""
        new = self._appended(view, "outcomes", schemas.OUTCOME_SCHEMA)
        if view.snapshot is None or not view.batches["outcomes"]:
            return new
        kept = self.spark.read.schema(schemas.OUTCOME_SCHEMA).parquet(f"{view.snapshot}/outcomes")
        return new.unionByName(kept.join(new.select("incident_id"), "incident_id", "left_semi").select(*new.columns))

    def outcomes(self) -> DataFrame:
        """Outcomes appended since the last compaction."""
        return self._appended(self._view(), "outcomes", schemas.OUTCOME_SCHEMA)

    def append_outcomes(self, outcomes: DataFrame) -> DataFrame:
        rows = outcomes.select(*[F.col(f.name).cast(f.dataType) for f in schemas.OUTCOME_SCHEMA.fields])
        batch = f"{self.outcomes_path}/batch={uuid.uuid4().hex}"
        rows.write.mode("append").parquet(batch)
        return self.spark.read.schema(schemas.OUTCOME_SCHEMA).parquet(batch)

    def _current(self, view: View) -> DataFrame:
        docs = self._documents(view)
        if not view.batches["outcomes"]:
            return docs
        return analysis.apply_outcomes(docs, self._outcomes(view).dropDuplicates(["incident_id", "applied_at", "seq", "outcome"]))

    def current(self) -> DataFrame:
        """Current incident state: documents with their latest outcomes applied."""
        return self._current(self._view()).select(*schemas.INCIDENT_COLUMNS)

    def compact(self) -> list[str]:
        """Fold everything appended so far, and the seed, into a new snapshot with one current document per incident.

        The store reads the same as before. Each incident's latest success and failure are kept
        beside its document, so that outcomes which arrive late still lose to them. Batches whose
        writer has not finished are left for the next time. Returns the folders that no later read
        needs: the storage's owner may delete them once running reads have ended.
        """
        view = self._view()
        batches = {t: [b for b in view.batches[t] if path_exists(self.spark, f"{self.root}/{t}/{b}/_SUCCESS")] for t in TABLES}
        finished = View(view.snapshot, batches, view.folded)
        older = folder_names(self.spark, self.snapshots_path)
        generation = max((int(n.split("-")[0]) for n in older), default=0) + 1
        snapshot = f"{self.snapshots_path}/{generation:08d}-{uuid.uuid4().hex}"

        self._current(finished).write.parquet(f"{snapshot}/documents")
        outcomes = self._appended(finished, "outcomes", schemas.OUTCOME_SCHEMA)
        if view.snapshot is not None:
            outcomes = outcomes.unionByName(self.spark.read.schema(schemas.OUTCOME_SCHEMA).parquet(f"{view.snapshot}/outcomes"))
        analysis.latest_outcomes(outcomes).write.parquet(f"{snapshot}/outcomes")

        folded = view.folded + [(t, b) for t in TABLES for b in batches[t]]
        (self.spark.createDataFrame(folded, FOLDED).coalesce(1).write
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{snapshot}/folded"))
        return [f"{self.root}/{t}/{b}" for t, b in folded] + [f"{self.snapshots_path}/{n}" for n in older]
