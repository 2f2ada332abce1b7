"""Jobs over raw manifest lines: tokenising, completeness, typed records, features, quarantine.

Two parsers exist side by side, as in the manifests' history:

* the token parser cuts a line at every comma (quotes ignored), so the quoted
  ``"Surname, Given"`` name spans tokens 3 and 4 and a record has 13 tokens;
* the CSV parser honours double-quote quoting and yields the 12 header columns.

Every job here is narrow (no shuffle, except the per-file counts); the parsing functions
are shared with the streaming ingest so batch and stream give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.recode import LINE_EMBARKED_CODES, LINE_SEX_CODES, recode
from tabwright.functions.records import (
    count_missing,
    field,
    join_fields,
    mark_missing,
    pad_fields,
    split_fields as cut_fields,
    starts_with_digit,
    strict_number,
)
from tabwright.operators import records
from tabwright.plans.common import PASSENGER_COLUMNS, passenger_lines, write_parquet, written
from tabwright.session import fresh_path

# Token layout of a record under the token parser (13 tokens, name in two).
TOKEN_NAMES = [
    "PassengerId", "Survived", "Pclass", "firstName", "lastName", "Sex", "Age",
    "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked",
]
WIDTH = len(TOKEN_NAMES)
NUMERIC_TOKENS = {"PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"}
# Token positions of the model's inputs: Pclass, Sex, Age, SibSp, Parch, Fare, Embarked.
FEATURE_POSITIONS = [2, 5, 6, 7, 8, 10, 12]

# CSV columns that must hold whole numbers, and those that may hold a number or nothing.
WHOLE_COLUMNS = ["PassengerId", "Survived", "Pclass", "SibSp", "Parch"]
NUMBER_COLUMNS = ["Age", "Fare"]

_DIGIT = "regexp_matches(value, '^[0-9]')"
_TOKENS = "string_split(value, ',')"
_PADDED = f"list_transform(list_resize({_TOKENS}, greatest(13, len({_TOKENS}))), lambda x: NULLIF(x, ''))"


# --- token parser steps ------------------------------------------------------------------

FILTER_DATA_LINES_SQL = f"SELECT line_id, value FROM passenger_lines WHERE {_DIGIT}"


def filter_data_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines beginning with an ASCII digit."""
    return records.data_lines(passenger_lines(spark, folder)).select("line_id", "value")


SPLIT_FIELDS_SQL = f"""
SELECT line_id, {_TOKENS} AS fields, CAST(len({_TOKENS}) AS INTEGER) AS n_fields FROM passenger_lines
"""


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every line cut at every comma, empty fields kept."""
    f = cut_fields("value")
    return passenger_lines(spark, folder).select("line_id", f.alias("fields"), F.size(f).alias("n_fields"))


PAD_SHORT_RECORDS_SQL = f"""
SELECT line_id, list_resize({_TOKENS}, greatest(13, len({_TOKENS}))) AS fields,
       CAST(len({_TOKENS}) AS INTEGER) AS n_fields
FROM passenger_lines WHERE {_DIGIT}
"""


def pad_short_records(spark: SparkSession, folder: str) -> DataFrame:
    """Data records padded with missing fields up to 13."""
    f = cut_fields("value")
    return records.data_lines(passenger_lines(spark, folder)).select(
        "line_id", pad_fields(f, WIDTH).alias("fields"), F.size(f).alias("n_fields")
    )


MARK_MISSING_FIELDS_SQL = f"""
SELECT line_id, list_transform({_TOKENS}, lambda x: NULLIF(x, '')) AS fields,
       CAST(len(list_filter({_TOKENS}, lambda x: x = '')) AS INTEGER) AS n_missing
FROM passenger_lines WHERE {_DIGIT}
"""


def mark_missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Data records with empty fields marked missing (null)."""
    marked = mark_missing(cut_fields("value"))
    return records.data_lines(passenger_lines(spark, folder)).select(
        "line_id", marked.alias("fields"), count_missing(marked).alias("n_missing")
    )


ID_LABEL_PAYLOAD_SQL = f"""
SELECT line_id, f[1] AS id, f[2] AS label,
       array_to_string(list_transform(f[3:], lambda x: COALESCE(x, 'null')), ',') AS payload
FROM (SELECT line_id, {_PADDED} AS f FROM passenger_lines WHERE {_DIGIT})
"""


def tokens(df: DataFrame) -> DataFrame:
    """Data lines with ``fields`` (13+ tokens, empty as null) and the raw ``n_fields``."""
    return records.tokenize(records.data_lines(df), WIDTH)


def id_label_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each data record's id, label and the rest joined by commas (missing as null)."""
    t = tokens(passenger_lines(spark, folder))
    return t.select(
        "line_id",
        field("fields", 0).alias("id"),
        field("fields", 1).alias("label"),
        join_fields("fields", 2).alias("payload"),
    )


DROP_INCOMPLETE_RECORDS_SQL = f"""
SELECT line_id, value FROM passenger_lines
WHERE {_DIGIT} AND len({_TOKENS}) >= 13 AND len(list_filter({_TOKENS}, lambda x: x = '')) = 0
"""


def drop_incomplete_records(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines none of whose fields is empty or padded, unchanged."""
    t = tokens(passenger_lines(spark, folder))
    return records.complete_records(t, WIDTH, allow_longer=True).select("line_id", "value")


DROP_FIELDS_BY_POSITION_SQL = f"""
SELECT line_id, [NULLIF(f[3], ''), NULLIF(f[6], ''), NULLIF(f[7], ''), NULLIF(f[8], ''),
                 NULLIF(f[9], ''), NULLIF(f[11], ''), NULLIF(f[13], '')] AS kept
FROM (SELECT line_id, {_TOKENS} AS f FROM passenger_lines WHERE {_DIGIT}) WHERE len(f) = 13
"""


def drop_fields_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """The seven model fields of every 13-field data record (name, ticket, cabin dropped)."""
    t = tokens(passenger_lines(spark, folder)).where(F.col("n_fields") == WIDTH)
    return t.select("line_id", F.array(*[field("fields", i) for i in FEATURE_POSITIONS]).alias("kept"))


RECODE_STRICT_SQL = f"""
SELECT line_id,
       CAST(CASE f[6] WHEN 'female' THEN 0 WHEN 'male' THEN 1 END AS INTEGER) AS Sex,
       CAST(CASE f[13] WHEN 'C' THEN 0 WHEN 'S' THEN 1 WHEN 'Q' THEN 2 END AS INTEGER) AS Embarked
FROM (SELECT line_id, {_TOKENS} AS f FROM passenger_lines WHERE {_DIGIT}) WHERE len(f) = 13
"""


def strict_codes(fields: str = "fields") -> dict[str, Column]:
    """Sex and port by the line parser's codes; any other non-empty value fails the job."""
    return {
        "Sex": recode(field(fields, 5), LINE_SEX_CODES, on_unknown="error", name="Sex"),
        "Embarked": recode(field(fields, 12), LINE_EMBARKED_CODES, on_unknown="error", name="Embarked"),
    }


def recode_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Sex and port of every 13-field data record by the line parser's codes."""
    t = tokens(passenger_lines(spark, folder)).where(F.col("n_fields") == WIDTH)
    codes = strict_codes()
    return t.select("line_id", codes["Sex"].alias("Sex"), codes["Embarked"].alias("Embarked"))


# --- complete records: typed table and features ----------------------------------------------

TO_TYPED_RECORDS_SQL = f"""
SELECT line_id,
       {', '.join(
           f"CAST(trim(f[{i + 1}]) AS DOUBLE) AS {n}" if n in NUMERIC_TOKENS else f"f[{i + 1}] AS {n}"
           for i, n in enumerate(TOKEN_NAMES)
       )}
FROM (SELECT line_id, {_PADDED} AS f, len({_TOKENS}) AS n FROM passenger_lines WHERE {_DIGIT})
WHERE n <= 13 AND len(list_filter(f, lambda x: x IS NULL)) = 0
"""


def complete_token_records(df: DataFrame) -> DataFrame:
    """Data lines of at most 13 tokens with no missing token."""
    return records.complete_records(tokens(df), WIDTH)


def to_typed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Complete token records mapped by position to the 13-field typed record."""
    t = complete_token_records(passenger_lines(spark, folder))
    cols = [
        strict_number(field("fields", i), n).alias(n) if n in NUMERIC_TOKENS else field("fields", i).alias(n)
        for i, n in enumerate(TOKEN_NAMES)
    ]
    return t.select("line_id", *cols)


LINES_TO_FEATURES_SQL = f"""
SELECT line_id, CAST(trim(f[1]) AS BIGINT) AS PassengerId, CAST(trim(f[2]) AS DOUBLE) AS Label,
       [CAST(trim(f[3]) AS DOUBLE),
        CASE f[6] WHEN 'female' THEN 0.0 WHEN 'male' THEN 1.0 END,
        CAST(trim(f[7]) AS DOUBLE), CAST(trim(f[8]) AS DOUBLE), CAST(trim(f[9]) AS DOUBLE),
        CAST(trim(f[11]) AS DOUBLE),
        CASE f[13] WHEN 'C' THEN 0.0 WHEN 'S' THEN 1.0 WHEN 'Q' THEN 2.0 END] AS features
FROM (SELECT line_id, {_PADDED} AS f, len({_TOKENS}) AS n FROM passenger_lines WHERE {_DIGIT})
WHERE n <= 13 AND len(list_filter(f, lambda x: x IS NULL)) = 0
"""


def feature_records(df: DataFrame) -> DataFrame:
    """Complete token records as ``(line_id, PassengerId, Label, features)``; the seven
    features are Pclass, Sex code, Age, SibSp, Parch, Fare and port code as doubles."""
    t = complete_token_records(df)
    codes = strict_codes()
    values = {
        2: strict_number(field("fields", 2), "Pclass"),
        5: codes["Sex"].cast("double"),
        6: strict_number(field("fields", 6), "Age"),
        7: strict_number(field("fields", 7), "SibSp"),
        8: strict_number(field("fields", 8), "Parch"),
        10: strict_number(field("fields", 10), "Fare"),
        12: codes["Embarked"].cast("double"),
    }
    return t.select(
        "line_id",
        strict_number(field("fields", 0), "PassengerId", "bigint").alias("PassengerId"),
        strict_number(field("fields", 1), "Survived").alias("Label"),
        F.array(*[values[i] for i in FEATURE_POSITIONS]).alias("features"),
    )


def label_balance(df: DataFrame) -> DataFrame:
    """Positive and negative labels over all data lines, before incomplete ones are dropped."""
    label = field(cut_fields("value"), 1).try_cast("double")
    return records.data_lines(df).agg(
        F.count_if(label != 0).alias("positive"), F.count_if(label == 0).alias("negative")
    )


def lines_to_features(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines to one ``(id, label, 7 features)`` row per complete record, written as a
    table; the label balance over all data lines is written beside it."""
    out = fresh_path(spark, "lines_to_features")
    lines = passenger_lines(spark, folder)
    write_parquet(label_balance(lines), f"{out}/label_balance")
    write_parquet(feature_records(lines), f"{out}/features")
    return spark.read.parquet(f"{out}/features")


TYPED_COLUMNS = [
    "line_id", "PassengerId", "Survived", "Pclass", "surname", "given_names", "Sex", "Age",
    "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked",
]
_CSV_NUMERIC = ["PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]


def typed_records(df: DataFrame) -> DataFrame:
    """Data lines parsed as quoted CSV into the typed passenger table.

    Rows with a missing column (Cabin included) or a name without a comma are dropped
    before the numeric columns are read, and a numeric column holding other text fails the
    job naming the column.
    """
    parsed = records.parse_once(
        records.data_lines(df).select("line_id", "value"), records.csv_fields("value", PASSENGER_COLUMNS), "r"
    )
    name_parts = F.split(F.col("r.Name"), ",", 2)
    named = parsed.select(
        "line_id",
        *[F.col(f"r.{c}").alias(c) for c in PASSENGER_COLUMNS if c != "Name"],
        F.trim(F.get(name_parts, 0)).alias("surname"),
        F.trim(F.get(name_parts, 1)).alias("given_names"),
    )
    complete = named.dropna(how="any")
    return complete.select(
        *[strict_number(c, c).alias(c) if c in _CSV_NUMERIC else F.col(c) for c in TYPED_COLUMNS]
    )


def lines_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines to the typed table of complete records, written and returned."""
    return written(spark, typed_records(passenger_lines(spark, folder)), "lines_to_table")


# --- validation and quarantine -------------------------------------------------------------


def _checked(df: DataFrame) -> DataFrame:
    """Lines with the CSV record ``_r`` and ``reason``: why it is not well-formed (null when it is)."""
    parsed = records.parse_once(df, records.csv_fields("value", PASSENGER_COLUMNS), "_r")
    return parsed.withColumn("reason", records.rejection_reason("value", "_r", WHOLE_COLUMNS, NUMBER_COLUMNS))


def with_rejection(df: DataFrame) -> DataFrame:
    """Lines with ``reason``: why each is not a well-formed record (null when it is)."""
    return _checked(df).drop("_r")


def well_formed_records(df: DataFrame) -> DataFrame:
    """The well-formed lines as typed passengers (empty fields are null), each distinct line once
    with the earliest ``received_at`` of its copies."""
    once = df.groupBy("value").agg(F.min("received_at").alias("received_at"))
    good = _checked(once).where(F.col("reason").isNull())
    types = {c: "int" for c in WHOLE_COLUMNS} | {c: "double" for c in NUMBER_COLUMNS} | {"PassengerId": "bigint"}
    return good.select(
        *[(F.trim(f"_r.{c}").try_cast(types[c]) if c in types else F.col(f"_r.{c}")).alias(c) for c in PASSENGER_COLUMNS],
        "received_at",
    )


def quarantine(df: DataFrame) -> DataFrame:
    return with_rejection(df).where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason", "value"
    )


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that is not a well-formed record, with its reason, written to its own table."""
    return written(spark, quarantine(passenger_lines(spark, folder)), "quarantine_bad_lines")


def validate_manifest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: arrival time, lines, data lines, well-formed records and rejected lines."""
    checked = with_rejection(passenger_lines(spark, folder))
    return (
        checked.groupBy("file_name")
        .agg(
            F.max("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(starts_with_digit("value")).alias("data_lines"),
            F.count_if(F.col("reason").isNull()).alias("well_formed"),
        )
        .withColumn("rejected", F.col("lines") - F.col("well_formed"))
    )
