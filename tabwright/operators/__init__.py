"""Table-level operators: functions from DataFrames to DataFrames (or to fitted state).

* ``prepare``   -- projection, missing rows, fixed and fitted fills, label joins,
  de-duplication, latest record per key, stacking splits.
* ``profiling`` -- column summaries, approximate quantiles and distinct counts, schema
  profile, value counts, grouped rates; several profiles can share one pass.
* ``keyed``     -- per-key 64-bit sums and truncated means.
* ``records``   -- raw delimited lines: data lines, tokens, CSV fields, rejection reasons.
* ``features``  -- category indexes, indicators, standardisation and principal components,
  fitted in one pass and applied as column expressions.
* ``models``    -- logistic regression fits, k-fold tuning and scoring expressions.
* ``keyed_table`` -- keyed Parquet tables that grow by small parts, merged on reading.
* ``regression`` -- many logistic regressions fitted together over one persisted input.
* ``running`` -- running totals over a table of any size.
"""
