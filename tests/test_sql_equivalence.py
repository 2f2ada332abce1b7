"""Each job with a SQL statement of its result gives the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from tabwright.plans import keyed, labels, lines, manifest
from tests.sql_compare import assert_same, duck

CASES = {
    "dedupe_passengers": (manifest.dedupe_passengers, manifest.DISTINCT_PASSENGERS_SQL),
    "conflicting_passenger_ids": (manifest.conflicting_passenger_ids, manifest.CONFLICTING_IDS_SQL),
    "survival_rate_by_group": (manifest.survival_rate_by_group, manifest.SURVIVAL_RATE_SQL),
    "impute_fitted": (manifest.impute_fitted, manifest.FITTED_FILLS_SQL),
    "impute_mean": (manifest.impute_mean, manifest.IMPUTE_MEAN_SQL),
    "impute_mode": (manifest.impute_mode, manifest.IMPUTE_MODE_SQL),
    "describe_numeric": (manifest.describe_numeric, manifest.DESCRIBE_NUMERIC_SQL),
    "describe_string": (manifest.describe_string, manifest.DESCRIBE_STRING_SQL),
    "column_mean": (manifest.column_mean, manifest.COLUMN_MEAN_SQL),
    "value_counts": (manifest.value_counts, manifest.VALUE_COUNTS_SQL),
    "class_balance": (manifest.class_balance, manifest.CLASS_BALANCE_SQL),
    "schema_profile": (manifest.schema_profile, manifest.SCHEMA_PROFILE_SQL),
    "split_name": (manifest.split_name, manifest.SPLIT_NAME_SQL),
    "select_columns": (manifest.select_columns, manifest.SELECT_COLUMNS_SQL),
    "recode_values": (manifest.recode_values, manifest.RECODE_VALUES_SQL),
    "filter_not_null": (manifest.filter_not_null, manifest.FILTER_NOT_NULL_SQL),
    "drop_missing_rows": (manifest.drop_missing_rows, manifest.DROP_MISSING_ROWS_SQL),
    "extract_label": (manifest.extract_label, manifest.EXTRACT_LABEL_SQL),
    "assign_folds": (manifest.assign_folds, manifest.ASSIGN_FOLDS_SQL),
    "prepare_table": (manifest.prepare_table, manifest.PREPARE_TABLE_SQL),
    "survival_by_title": (manifest.survival_by_title, manifest.SURVIVAL_BY_TITLE_SQL),
    "ticket_group_profile": (manifest.ticket_group_profile, manifest.TICKET_GROUPS_SQL),
    "latest_labels": (labels.latest_labels, labels.LATEST_LABELS_SQL),
    "label_coverage": (labels.label_coverage, labels.LABEL_COVERAGE_SQL),
    "attach_labels": (labels.attach_labels, labels.ATTACH_LABELS_SQL),
    "accuracy_score": (labels.accuracy_score, labels.ACCURACY_SCORE_SQL),
    "sum_by_key": (keyed.sum_by_key, keyed.SUM_BY_KEY_SQL),
    "scaled_sum_by_key": (keyed.scaled_sum_by_key, keyed.SCALED_SUM_BY_KEY_SQL),
    "mean_by_key": (keyed.mean_by_key, keyed.MEAN_BY_KEY_SQL),
    "average_per_key": (keyed.average_per_key, keyed.AVERAGE_PER_KEY_SQL),
    "text_sink": (keyed.text_sink, keyed.TEXT_SINK_SQL),
    "filter_data_lines": (lines.filter_data_lines, lines.FILTER_DATA_LINES_SQL),
    "split_fields": (lines.split_fields, lines.SPLIT_FIELDS_SQL),
    "pad_short_records": (lines.pad_short_records, lines.PAD_SHORT_RECORDS_SQL),
    "mark_missing_fields": (lines.mark_missing_fields, lines.MARK_MISSING_FIELDS_SQL),
    "id_label_payload": (lines.id_label_payload, lines.ID_LABEL_PAYLOAD_SQL),
    "drop_incomplete_records": (lines.drop_incomplete_records, lines.DROP_INCOMPLETE_RECORDS_SQL),
    "drop_fields_by_position": (lines.drop_fields_by_position, lines.DROP_FIELDS_BY_POSITION_SQL),
    "recode_strict": (lines.recode_strict, lines.RECODE_STRICT_SQL),
    "to_typed_records": (lines.to_typed_records, lines.TO_TYPED_RECORDS_SQL),
    "lines_to_features": (lines.lines_to_features, lines.LINES_TO_FEATURES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, which):
    import os

    folder = os.path.join(data_root, which)
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql)
