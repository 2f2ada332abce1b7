"""Retraining with newly received manifests, and keeping the better model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.plans import modeling
from tabwright.plans.common import (
    KEY,
    PASSENGER_COLUMNS,
    holdout_labels,
    holdout_passengers,
    passenger_lines,
    passengers,
    write_parquet,
)
from tabwright.plans.labels import accuracy
from tabwright.plans.lines import quarantine, well_formed_records
from tabwright.session import fresh_path


def new_records(lines: DataFrame, *known: DataFrame) -> DataFrame:
    """The well-formed records of ``lines`` whose passenger number is in none of the ``known`` tables."""
    found = well_formed_records(lines).select(*PASSENGER_COLUMNS)
    for table in known:
        found = found.join(table.select(KEY), KEY, "left_anti")
    return found.select(*PASSENGER_COLUMNS)


def promotes(candidate: float | None, current: float | None) -> bool:
    """Whether the candidate replaces the current model: it must have been judged, and not be worse."""
    return candidate is not None and (current is None or candidate >= current)


def retrain_with_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model with and without newly received records and promote the new one unless it is
    less accurate on the hold-out passengers.

    Writes the extended training table, the rejected lines, and the promoted model with its
    feature stages; returns both models' figures.
    """
    out = fresh_path(spark, "retrain_with_manifests")
    lines, current = passenger_lines(spark, folder), passengers(spark, folder)
    holdout, labels = holdout_passengers(spark, folder), holdout_labels(spark, folder)
    write_parquet(quarantine(lines), f"{out}/quarantine")
    write_parquet(current.select(*PASSENGER_COLUMNS).unionByName(new_records(lines, current, holdout)), f"{out}/training")

    runs, found = {}, {}
    for name, train in {"current": current, "candidate": spark.read.parquet(f"{out}/training")}.items():
        runs[name] = run = modeling.choose_model(modeling.complete_training_rows(train))
        run.release()
        found[name] = accuracy(modeling.judged_passengers(run, holdout, labels), "Survived", "prediction").first()
    promoted = "candidate" if promotes(found["candidate"]["accuracy"], found["current"]["accuracy"]) else "current"
    runs[promoted].features.save(spark, f"{out}/promoted/feature_stages")
    runs[promoted].model.save(spark, f"{out}/promoted/model")
    rows = [(n, sum(runs[n].tuning.fold_rows), r["rows"], r["accuracy"], n == promoted) for n, r in found.items()]
    return spark.createDataFrame(rows, "model string, train_rows long, holdout_rows long, accuracy double, promoted boolean")
