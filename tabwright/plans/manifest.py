"""Jobs over the training manifest (and the hold-out manifest where a fit is applied).

Each job takes ``(spark, folder)`` where ``folder`` holds the Parquet tables, and returns
a DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over the tables
(registered as views under their names); the tests compare both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.recode import EMBARKED_CODES, SEX_CODES, recode
from tabwright.operators import prepare, profiling
from tabwright.plans.common import (
    KEY,
    MODEL_COLUMNS,
    NUMERIC_COLUMNS,
    PASSENGER_COLUMNS,
    TEXT_COLUMNS,
    fold_of,
    holdout_passengers,
    passengers,
    write_parquet,
    written,
)
from tabwright.session import fresh_path

# Fixed fills of the cleaning job: the value it calls the mean age and the mode port code.
AGE_FILL = 30.0
EMBARKED_FILL = 0

_EMBARKED_CASE = "CASE Embarked WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END"
_SEX_CASE = "CASE Sex WHEN 'male' THEN 1 WHEN 'female' THEN 0 END"
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in MODEL_COLUMNS)


# --- de-duplication -----------------------------------------------------------------

DISTINCT_PASSENGERS_SQL = "SELECT DISTINCT * FROM passengers"


def dedupe_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows removed (all columns, nulls equal); revisions of an id are kept.
    The de-duplicated table is written and returned from its files."""
    return written(spark, prepare.dedupe_rows(passengers(spark, folder)), "dedupe_passengers")


CONFLICTING_IDS_SQL = f"""
WITH v AS (
  SELECT PassengerId, COUNT(*) AS copies FROM passengers
  GROUP BY {", ".join(PASSENGER_COLUMNS)}
)
SELECT PassengerId, CAST(SUM(copies) AS BIGINT) AS "rows", COUNT(*) AS versions
FROM v GROUP BY PassengerId HAVING COUNT(*) >= 2
"""


def conflicting_passenger_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger numbers seen with two or more distinct versions of their row."""
    return prepare.conflicting_keys(passengers(spark, folder), KEY)


# --- grouped rates ----------------------------------------------------------------------

SURVIVAL_RATE_SQL = """
SELECT Pclass, Sex, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE Survived = 1) AS survivors,
       COUNT(*) FILTER (WHERE Survived = 1) / COUNT(*) AS rate
FROM passengers GROUP BY Pclass, Sex
"""


def survival_rate_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate per (ticket class, Sex as stored)."""
    return profiling.rate_by_group(passengers(spark, folder), ["Pclass", "Sex"], "Survived")


# --- imputation ---------------------------------------------------------------------------

FITTED_FILLS_SQL = f"""
WITH codes AS (SELECT {_EMBARKED_CASE} AS e FROM passengers),
m AS (SELECT e FROM codes WHERE e IS NOT NULL GROUP BY e ORDER BY COUNT(*) DESC, e LIMIT 1),
r AS (
  SELECT 'train' AS split, PassengerId, Age, Embarked FROM passengers
  UNION ALL
  SELECT 'holdout' AS split, PassengerId, Age, Embarked FROM holdout_passengers
)
SELECT split, PassengerId,
       COALESCE(Age, (SELECT AVG(Age) FROM passengers)) AS Age,
       CAST(COALESCE({_EMBARKED_CASE}, (SELECT e FROM m)) AS INTEGER) AS Embarked
FROM r
"""


def _with_codes(df: DataFrame) -> DataFrame:
    return df.withColumn("Embarked", recode("Embarked", EMBARKED_CODES))


def impute_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """Age filled with the training mean and the port code with the training mode, fitted
    on the training rows only and applied to training and hold-out rows alike."""
    train = _with_codes(passengers(spark, folder))
    fills = prepare.fit_fill_values(train, {"Age": "mean", "Embarked": "mode"})
    holdout = _with_codes(holdout_passengers(spark, folder))
    both = prepare.label_splits({"train": train, "holdout": holdout}, [KEY, "Age", "Embarked"])
    return prepare.fill_missing(both, fills)


def impute_median_age(spark: SparkSession, folder: str) -> DataFrame:
    """Age filled with an approximate median of the training ages (rank error <= n/10000)."""
    train = passengers(spark, folder)
    fills = prepare.fit_fill_values(train, {"Age": "median"})
    both = prepare.label_splits(
        {"train": train, "holdout": holdout_passengers(spark, folder)}, [KEY, "Age"]
    )
    return prepare.fill_missing(both, fills)


IMPUTE_MEAN_SQL = "SELECT PassengerId, CASE WHEN Age IS NULL OR isnan(Age) THEN 30.0 ELSE Age END AS Age FROM passengers"


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Missing (null or NaN) ages replaced by the fixed value 30."""
    df = passengers(spark, folder).select(KEY, "Age")
    return prepare.fill_missing(df, {"Age": AGE_FILL})


IMPUTE_MODE_SQL = f"SELECT PassengerId, CAST(COALESCE({_EMBARKED_CASE}, 0) AS INTEGER) AS Embarked FROM passengers"


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Port recoded exactly (S 0, C 1, Q 2); null or any other value becomes the fixed 0."""
    return passengers(spark, folder).select(
        KEY, recode("Embarked", EMBARKED_CODES, on_unknown="default", default=EMBARKED_FILL).alias("Embarked")
    )


# --- profiles -------------------------------------------------------------------------------

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, "
    f"STDDEV_SAMP({c}) AS stddev, CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max "
    f"FROM passengers"
    for c in NUMERIC_COLUMNS
)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample stddev, min and max of every numeric column but the id."""
    return profiling.describe_numeric(passengers(spark, folder), NUMERIC_COLUMNS)


def _num(c: str) -> str:
    pattern = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return f"CASE WHEN regexp_matches(trim({c}), '{pattern}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


DESCRIBE_STRING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({_num(c)}) AS mean, "
    f"STDDEV_SAMP({_num(c)}) AS stddev, MIN({c}) AS min, MAX({c}) AS max FROM passengers"
    for c in TEXT_COLUMNS
)


def describe_string(spark: SparkSession, folder: str) -> DataFrame:
    """count, binary-order extremes, and moments of number-like values of text columns."""
    return profiling.describe_string(passengers(spark, folder), TEXT_COLUMNS)


def describe_with_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """describe_numeric plus approximate quartiles, in one pass."""
    return profiling.describe_with_percentiles(passengers(spark, folder), NUMERIC_COLUMNS)


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of Age and Fare."""
    return profiling.approx_quantiles(passengers(spark, folder), ["Age", "Fare"])


def _surname(name: str = "Name"):
    return F.trim(F.get(F.split(F.col(name), ",", 2), 0))


def _given_names(name: str = "Name"):
    return F.trim(F.get(F.split(F.col(name), ",", 2), 1))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct names, tickets, cabins and surnames (relative error ~1%)."""
    df = passengers(spark, folder)
    return profiling.approx_distinct(
        df,
        {"Name": F.col("Name"), "Ticket": F.col("Ticket"), "Cabin": F.col("Cabin"), "surname": _surname()},
    )


COLUMN_MEAN_SQL = "SELECT AVG(Age) AS mean_age, COUNT(Age) AS non_null FROM passengers"


def column_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age over all rows, ignoring missing ages."""
    return profiling.column_mean(passengers(spark, folder), "Age", name="mean_age")


VALUE_COUNTS_SQL = f"""
SELECT CAST(e AS INTEGER) AS Embarked, COUNT(*) AS count
FROM (SELECT {_EMBARKED_CASE} AS e FROM passengers) WHERE e IS NOT NULL GROUP BY e
"""


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per recoded port of embarkation (missing codes left out)."""
    return profiling.value_counts(passengers(spark, folder), recode("Embarked", EMBARKED_CODES), "Embarked")


CLASS_BALANCE_SQL = """
SELECT COUNT(*) FILTER (WHERE Survived <> 0) AS positive,
       COUNT(*) FILTER (WHERE Survived = 0) AS negative FROM passengers
"""


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative labels over all training rows, before any cleaning."""
    return profiling.class_balance(passengers(spark, folder), "Survived")


_SPARK_TYPES = {
    "PassengerId": "bigint", "Survived": "int", "Pclass": "int", "Name": "string", "Sex": "string",
    "Age": "double", "SibSp": "int", "Parch": "int", "Ticket": "string", "Fare": "double",
    "Cabin": "string", "Embarked": "string",
}
SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{_SPARK_TYPES[c]}' AS data_type, "
    f"TRUE AS nullable, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count FROM passengers"
    for i, c in enumerate(PASSENGER_COLUMNS)
)


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each column's position, type, nullability and null count."""
    return profiling.schema_profile(passengers(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the smallest passenger numbers."""
    return profiling.preview_rows(passengers(spark, folder), [KEY], 5)


SPLIT_NAME_SQL = """
SELECT PassengerId,
       trim(CASE WHEN strpos(Name, ',') > 0 THEN substr(Name, 1, strpos(Name, ',') - 1) ELSE Name END) AS surname,
       CASE WHEN strpos(Name, ',') > 0 THEN trim(substr(Name, strpos(Name, ',') + 1)) END AS given_names
FROM passengers
"""


def split_name(spark: SparkSession, folder: str) -> DataFrame:
    """Surname (before the first comma) and given names (after it), both trimmed."""
    return passengers(spark, folder).select(KEY, _surname().alias("surname"), _given_names().alias("given_names"))


# --- projections, filters, recoding ---------------------------------------------------------

SELECT_COLUMNS_SQL = f"SELECT {', '.join(MODEL_COLUMNS)} FROM passengers"


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The model's columns, in the model's order."""
    return prepare.select_columns(passengers(spark, folder), MODEL_COLUMNS)


RECODE_VALUES_SQL = f"""
SELECT PassengerId, CAST({_SEX_CASE} AS INTEGER) AS Sex, CAST({_EMBARKED_CASE} AS INTEGER) AS Embarked
FROM passengers
"""


def recode_values(spark: SparkSession, folder: str) -> DataFrame:
    """Sex and port recoded by exact lookup; unknown values become null."""
    return passengers(spark, folder).select(
        KEY, recode("Sex", SEX_CODES).alias("Sex"), recode("Embarked", EMBARKED_CODES).alias("Embarked")
    )


FILTER_NOT_NULL_SQL = "SELECT * FROM passengers WHERE Embarked IS NOT NULL"


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose port of embarkation is present."""
    return prepare.filter_not_null(passengers(spark, folder), "Embarked")


DROP_MISSING_ROWS_SQL = f"""
SELECT {', '.join(MODEL_COLUMNS)} FROM passengers
WHERE {_COMPLETE} AND NOT isnan(Age) AND NOT isnan(Fare)
"""


def drop_missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The model's columns, without rows holding a null or NaN among them."""
    return prepare.drop_missing_rows(passengers(spark, folder), MODEL_COLUMNS)


EXTRACT_LABEL_SQL = "SELECT PassengerId, CAST(Survived AS DOUBLE) AS Label FROM passengers"


def extract_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's label as a double named Label."""
    return prepare.extract_label(passengers(spark, folder), "Survived", KEY)


ASSIGN_FOLDS_SQL = f"""
SELECT CAST((PassengerId // 15) % 5 AS INTEGER) AS fold, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE Survived = 1) AS positives
FROM passengers WHERE {_COMPLETE} GROUP BY 1
"""


def assign_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Size and positives of each cross-validation fold of the complete training rows."""
    t = prepare.drop_missing_rows(passengers(spark, folder), [KEY] + MODEL_COLUMNS)
    return t.groupBy(fold_of().alias("fold")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("Survived") == 1).alias("positives")
    )


# --- the cleaning job -------------------------------------------------------------------------

PREPARED_COLUMNS = ["PassengerId", "Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]

PREPARE_TABLE_SQL = f"""
WITH r AS (
  SELECT 'train' AS split, {', '.join(PREPARED_COLUMNS)} FROM passengers
  UNION ALL
  SELECT 'holdout' AS split, PassengerId, CAST(NULL AS INTEGER) AS Survived, Pclass, Sex, Age,
         SibSp, Parch, Fare, Embarked FROM holdout_passengers
)
SELECT split, PassengerId, Survived, Pclass, CAST({_SEX_CASE} AS INTEGER) AS Sex,
       COALESCE(Age, 30.0) AS Age, SibSp, Parch, Fare,
       CAST(COALESCE({_EMBARKED_CASE}, 0) AS INTEGER) AS Embarked
FROM r
"""


def clean_manifest(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select, recode and impute one manifest: Sex coded and never filled, the port coded
    with unknowns as 0, Age filled with 30; Fare is left as it is.  ``keep`` names further
    columns to pass on."""
    cols = [c for c in PREPARED_COLUMNS if c in df.columns] + list(keep)
    coded = df.select(*cols).withColumns(
        {
            "Sex": recode("Sex", SEX_CODES),
            "Embarked": recode("Embarked", EMBARKED_CODES, on_unknown="default", default=EMBARKED_FILL),
        }
    )
    return prepare.fill_missing(coded, {"Age": AGE_FILL})


def prepare_reports(train: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The profile of the training rows that precedes cleaning.

    Schema with null counts, the summaries of Sex and Age and the rows per recoded port
    (a fixed set of three codes) share one aggregate pass; the five-row preview is a
    per-partition top-5.  Returns the reports and the cached aggregate row to release.
    """
    shared, row = profiling.shared_profiles(
        train,
        {
            "schema": profiling.schema_parts(train, "s"),
            "describe_sex": profiling.text_summary_parts(["Sex"], "x"),
            "describe_age": profiling.numeric_summary_parts(["Age"], "a"),
            "embarked_counts": profiling.code_count_parts(
                recode("Embarked", EMBARKED_CODES), sorted(EMBARKED_CODES.values()), "Embarked", "e"
            ),
        },
    )
    shared["embarked_counts"] = shared["embarked_counts"].where(F.col("count") > 0)
    shared["preview"] = profiling.preview_rows(train, [KEY], 5)
    return shared, row


def write_reports(reports: dict[str, DataFrame], path: str) -> None:
    """Write small reports of different shapes in one job: each row as a JSON line, in a
    text table partitioned by ``report``."""
    rows = None
    for name, report in reports.items():
        lines = report.select(F.lit(name).alias("report"), F.to_json(F.struct(*report.columns)).alias("value"))
        rows = lines if rows is None else rows.unionByName(lines)
    rows.coalesce(1).write.mode("errorifexists").partitionBy("report").text(path)


def prepare_table(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the training rows, then clean both manifests into one written table.

    The reports (schema with null counts, a five-row preview, summaries of Sex and Age,
    rows per recoded port before filling) are written beside the cleaned table as JSON
    lines, one folder per report.
    """
    out = fresh_path(spark, "prepare_table")
    train = passengers(spark, folder)
    holdout = holdout_passengers(spark, folder)
    reports, shared_row = prepare_reports(train)
    write_reports(reports, f"{out}/reports")
    shared_row.unpersist()
    cleaned = prepare.label_splits(
        {"train": clean_manifest(train), "holdout": clean_manifest(holdout)}, PREPARED_COLUMNS
    ).withColumn("Survived", F.col("Survived").cast("int"))
    write_parquet(cleaned, f"{out}/cleaned")
    return spark.read.parquet(f"{out}/cleaned")


# --- domain profiles ----------------------------------------------------------------------------

# The title: the text after the name's first comma up to and including the first period.
TITLE_PATTERN = r"^[^,]*,\s*([^.]*\.)"

SURVIVAL_BY_TITLE_SQL = f"""
SELECT NULLIF(regexp_extract(Name, '{TITLE_PATTERN}', 1), '') AS title, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE Survived = 1) AS survivors,
       COUNT(*) FILTER (WHERE Survived = 1) / COUNT(*) AS rate
FROM passengers GROUP BY 1
"""


def survival_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate per title taken from the name (``Mr.``, ``Mrs.``, ``Miss.``, ...);
    names without a recognisable title form the null group."""
    df = passengers(spark, folder).withColumn(
        "title", F.nullif(F.regexp_extract("Name", TITLE_PATTERN, 1), F.lit(""))
    )
    return profiling.rate_by_group(df, ["title"], "Survived")


TICKET_GROUPS_SQL = """
SELECT Ticket, COUNT(*) AS "rows", COUNT(DISTINCT PassengerId) AS passengers,
       COUNT(*) FILTER (WHERE Survived = 1) AS survivors,
       MIN(Fare) AS min_fare, MAX(Fare) AS max_fare, AVG(Fare) AS mean_fare
FROM passengers GROUP BY Ticket HAVING COUNT(DISTINCT PassengerId) >= 2
"""


def ticket_group_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets shared by two or more passengers: rows, distinct passengers, survivors and
    fare range.  The distinct count is planned as a two-level aggregate keyed first by
    (ticket, passenger), so one ticket shared by a large share of the rows is spread over
    many tasks before its final row is formed."""
    return (
        passengers(spark, folder)
        .groupBy("Ticket")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(KEY).alias("passengers"),
            F.count_if(F.col("Survived") == 1).alias("survivors"),
            F.min("Fare").alias("min_fare"),
            F.max("Fare").alias("max_fare"),
            F.avg("Fare").alias("mean_fare"),
        )
        .where(F.col("passengers") >= 2)
    )
