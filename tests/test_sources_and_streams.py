"""CSV and text round trips with odd values, and streams restarted between arrivals.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tabwright.sources.csv import read_csv, write_csv
from tabwright.sources.text import read_lines, write_lines

ODD_ROWS = [
    (1, 'Gum, Mr. Gil "Gig"', " male", 0.42, "A, B"),
    (2, "Ömi, Mrs. Ïna", "female ", 13.2417, ""),
    (3, None, "FEMALE", None, None),
    (4, "Plain", "male", 1e-7, "null"),
]
SCHEMA = "PassengerId bigint, Name string, Sex string, Fare double, Cabin string"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_values(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    write_csv(df, f"{scratch}/csv")
    back = {r.PassengerId: tuple(r) for r in read_csv(spark, f"{scratch}/csv").collect()}
    assert back[1] == (1, 'Gum, Mr. Gil "Gig"', " male", 0.42, "A, B")
    assert back[2][1:4] == ("Ömi, Mrs. Ïna", "female ", 13.2417)
    assert back[2][4] in ("", None)  # an empty string may come back as null
    assert back[3] == (3, None, "FEMALE", None, None)
    assert back[4] == (4, "Plain", "male", 1e-7, "null")


def test_read_lines_keeps_bom_blank_lines_and_numbers(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "wb") as f:
        f.write("﻿PassengerId,Name\n1,x\n\n   \n2,ÿ\n".encode("utf-8"))
    with open(f"{scratch}/in/b.csv", "wb") as f:
        f.write(b"h\r\n3,z")
    rows = {(r.file_name, r.line_no): r.value for r in read_lines(spark, f"{scratch}/in").collect()}
    assert rows[("a.csv", 1)] == "﻿PassengerId,Name"
    assert rows[("a.csv", 3)] == "" and rows[("a.csv", 4)] == "   " and rows[("a.csv", 5)] == "2,ÿ"
    assert ("a.csv", 6) not in rows
    assert rows[("b.csv", 1)] == "h" and rows[("b.csv", 2)] == "3,z"


def test_write_lines_quotes_only_when_needed(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b ", None), ('c,"d"', 3), ("null", 4)], "key string, value int")
    write_lines(df, f"{scratch}/out")
    got = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert got == sorted(["a,1", "b ,null", '"c,""d""",3', "null,4"])


def _land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)


LABELS = "PassengerId bigint, Survived int, recorded_at timestamp"


def test_lines_are_the_same_however_files_are_split(spark, scratch):
    os.makedirs(f"{scratch}/big")
    files = {
        "long": "".join(f"{i},line number {i}\n" for i in range(1, 401)),
        "marked": "\ufeffh\r\nlone\rreturn\r\n" + "ü,1\n" * 200 + "\n",
        "marked_open": "\ufeffh\n" + "x\n" * 300 + "last\r",
        "open": "h\n" * 300 + "last",
        "empty": "",
    }
    for name, text in files.items():
        with open(f"{scratch}/big/{name}", "wb") as f:
            f.write(text.encode("utf-8"))
    want = []
    for name, text in files.items():
        lines = text.replace("\r\n", "\n").split("\n")
        want += [(name, i, v) for i, v in enumerate(lines[:-1] if lines[-1] == "" else lines, 1)]
    whole = [tuple(r) for r in read_lines(spark, f"{scratch}/big").collect()]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        split = [tuple(r) for r in read_lines(spark, f"{scratch}/big").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(whole) == sorted(want)
    assert sorted(split) == sorted(want)


def test_command_line_lists_jobs_but_not_row_sets():
    from tabwright.__main__ import jobs

    names = set(jobs())
    assert {"train_and_evaluate", "lines_to_table", "prepare_table", "sum_by_key"} <= names
    assert not {"training_rows", "holdout_rows", "scoring_rows"} & names
