"""End-to-end jobs over the passenger tables, one function ``(spark, folder)`` per job.

* ``manifest`` -- the training manifest: cleaning, profiles, imputation, de-duplication.
* ``labels``   -- hold-out labels: current labels, coverage, label joins, stand-in accuracy.
* ``keyed``    -- key/value pairs: sums, scaled sums, means, text output.
* ``lines``    -- raw manifest lines: tokens, typed records, features, quarantine.
* ``modeling`` -- feature stages, logistic regression tuning, hold-out scoring.
* ``survival`` -- a model that scores every passenger, its calibration, and tests by input and week.
* ``evaluation`` -- ranking and cut-offs, drift of the inputs, comparison with other learners.
* ``retraining`` -- refitting with new manifests and promoting the better model.
"""
