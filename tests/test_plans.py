"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from tabwright.plans import keyed, labels, lines, manifest, modeling


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> list[str]:
    return re.findall(r"Exchange (\w+)", text)


def test_completeness_filters_reach_the_scan(spark, sf001):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan(manifest.drop_missing_rows(spark, sf001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    for c in ("Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"):
        assert f"IsNotNull({c})" in pushed
    # Only the projected columns are read.
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "Name" not in schema and "Cabin" not in schema and "Ticket" not in schema


def test_skew_proof_per_id_aggregation(spark, sf001):
    text = plan(manifest.conflicting_passenger_ids(spark, sf001))
    assert exchanges(text) == ["hashpartitioning", "hashpartitioning"]
    # Both shuffles are preceded by a partial aggregate (map-side combine).
    assert text.count("HashAggregate") == 4


def test_coverage_join_reuses_the_aggregates_partitioning(spark, sf001):
    text = plan(labels.label_coverage(spark, sf001))
    # One shuffle per side (each after a partial aggregate) and the final single row.
    assert sorted(exchanges(text)) == ["SinglePartition", "hashpartitioning", "hashpartitioning"]


def test_no_python_evaluation(spark, sf001):
    frames = [
        manifest.survival_rate_by_group(spark, sf001),
        manifest.describe_string(spark, sf001),
        manifest.impute_fitted(spark, sf001),
        labels.attach_labels(spark, sf001),
        keyed.mean_by_key(spark, sf001),
        lines.validate_manifest_files(spark, sf001),
        lines.feature_records(lines.passenger_lines(spark, sf001)),
        modeling.index_categories(spark, sf001),
        modeling.pca_project(spark, sf001),
    ]
    for df in frames:
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_per_key_sums_combine_before_the_shuffle(spark, sf001):
    text = plan(keyed.sum_by_key(spark, sf001))
    assert "partial_sum" in text and exchanges(text) == ["hashpartitioning"]


def test_distinct_estimates_keep_one_sketch_per_column(spark, sf001):
    text = plan(manifest.approx_distinct_counts(spark, sf001))
    assert text.count("approx_count_distinct") == 2  # partial and final, one sketch per group
