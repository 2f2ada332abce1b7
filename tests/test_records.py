"""Raw manifest lines: token parser, CSV parser, strict failures and quarantine reasons.

All lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tabwright.plans import lines as L

HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
EDGE_LINES = [
    HEADER,
    '1,1,1,"Alder, Mrs. Ann",female,38,1,0,PC 100,71.25,C85,C',  # complete
    '2,0,3,"Birch, Mr. Bo",male,22,1,0,A/5 200,7.25,,S',  # only Cabin missing
    '3,0,3,"Cedar, Mr. Cy",male,,0,0,300,8.5,E1,Q',  # Age missing
    '4,1,1,"Dale, Miss. Di",female,35,0,0,400,60,B2,',  # one trailing empty field
    '5,1,2,"Elm, Miss. Eve",female,4,1,1,500,16.5,,',  # two trailing empty fields
    '6,0,2,"Arnull, Mr. Fin",male,40,0,0,600,13,D2,S',  # "null" inside a name
    '7,1,1,"Gum, Mr. Gil ""Gig""",male,0.5,0,2,700,0,B1 B3,S',  # doubled quotes, zero fare
    "",  # blank line
    "   ",  # line of spaces
    '-1,1,1,"Neg, Mr. Ned",male,30,0,0,900,9,A1,S',  # negative id
    ' 8,0,3,"Lead, Mr. Lee",male,30,0,0,901,9,A1,S',  # leading space
    '9,0,3,"Comma, Mr. A, B",male,30,0,0,902,9,A2,S',  # second comma in the name
    '10,0,x,"Bad, Mr. Num",male,30,0,0,903,9,A3,S',  # class is not a number
    ",,,,,,,,,,,",  # a line of commas
    "END OF FILE",
]


def lines_df(spark, values):
    ts = dt.datetime(2026, 1, 5, 12, 0, 0)
    rows = [(i + 1, "m.csv", i + 1, ts, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, received_at timestamp, value string")


def test_features_of_complete_records(spark):
    # Everything but the line with a non-numeric class, which fails the job (tested below).
    kept = EDGE_LINES[:13] + EDGE_LINES[14:]
    out = {r.PassengerId: (r.Label, r.features) for r in L.feature_records(lines_df(spark, kept)).collect()}
    assert out[1] == (1.0, [1.0, 0.0, 38.0, 1.0, 0.0, 71.25, 0.0])
    assert out[6] == (0.0, [2.0, 1.0, 40.0, 0.0, 0.0, 13.0, 1.0])
    assert out[7] == (1.0, [1.0, 1.0, 0.5, 0.0, 2.0, 0.0, 1.0])
    assert not {2, 3, 4, 5, 9} & set(out)


def test_label_balance_counts_all_data_lines(spark):
    row = L.label_balance(lines_df(spark, EDGE_LINES[:8])).first()
    assert (row.positive, row.negative) == (4, 3)


def test_two_trailing_empties_padded_to_full_width(spark):
    t = {r.line_id: r for r in L.tokens(lines_df(spark, EDGE_LINES)).collect()}
    assert t[6].n_fields == 13 and t[6].fields[11] is None and t[6].fields[12] is None
    assert t[5].n_fields == 13 and t[5].fields[12] is None


def test_unknown_port_fails_naming_column_and_value(spark):
    bad = ['1,1,1,"Alder, Mrs. Ann",female,38,1,0,PC 100,71.25,C85,X']
    with pytest.raises(Exception, match=r"Embarked.*X"):
        L.feature_records(lines_df(spark, bad)).collect()


def test_text_age_fails_naming_column(spark):
    bad = ['1,1,1,"Alder, Mrs. Ann",female,old,1,0,PC 100,71.25,C85,C']
    with pytest.raises(Exception, match="Age"):
        L.feature_records(lines_df(spark, bad)).collect()
    with pytest.raises(Exception, match="Age"):
        L.typed_records(lines_df(spark, bad)).collect()


def test_bad_class_fails_the_feature_job(spark):
    with pytest.raises(Exception, match="Pclass"):
        L.feature_records(lines_df(spark, [EDGE_LINES[13]])).collect()


def test_typed_records_split_name_and_drop_incomplete(spark):
    rows = {r.line_id: r for r in L.typed_records(lines_df(spark, EDGE_LINES[:8])).collect()}
    assert sorted(rows) == [2, 7, 8]
    gum = rows[8]
    assert (gum.surname, gum.given_names) == ("Gum", 'Mr. Gil "Gig"')
    assert gum.Fare == 0.0 and gum.Cabin == "B1 B3"
    assert rows[7].surname == "Arnull"


def test_second_comma_stays_in_given_names(spark):
    rows = L.typed_records(lines_df(spark, [EDGE_LINES[12]])).collect()
    assert rows[0].surname == "Comma" and rows[0].given_names == "Mr. A, B"


def test_quarantine_reasons(spark):
    extra = ['11,0,3,"Long, Mr. L",male,30,0,0,904,9,A4,S,,', '12,0,3,"Age, Mr. A",male,young,0,0,905,9,A5,S']
    got = {r.value: r.reason for r in L.quarantine(lines_df(spark, EDGE_LINES + extra)).collect()}
    assert got[HEADER] == "no_digit"
    assert got[""] == "empty" and got["   "] == "empty"
    assert got[EDGE_LINES[10]] == "no_digit" and got[EDGE_LINES[11]] == "no_digit"
    assert got[EDGE_LINES[13]] == "bad_number"
    assert got[extra[0]] == "field_count"
    assert got[extra[1]] == "bad_number"
    assert got["END OF FILE"] == "no_digit"
    # Well-formed lines (complete or not) are not quarantined.
    for v in EDGE_LINES[1:8] + [EDGE_LINES[12]]:
        assert v not in got


def test_strict_codes_error_names_value(spark):
    bad = ['1,1,1,"Alder, Mrs. Ann",Female,38,1,0,PC 100,71.25,C85,C']
    df = L.tokens(lines_df(spark, bad))
    with pytest.raises(Exception, match=r"Sex.*Female"):
        df.select(L.strict_codes()["Sex"]).collect()


def test_no_shuffle_in_line_parsing(spark):
    for df in (L.feature_records(lines_df(spark, EDGE_LINES[:8])), L.typed_records(lines_df(spark, EDGE_LINES[:8]))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_long_and_unclosed_quoted_fields_are_counted(spark):
    from tabwright.plans.lines import quarantine

    # Made-up lines: a very long name, a name whose quote never closes, and one field too few.
    long_name = '1,0,3,"' + "x" * 50_000 + ', Mr. A",male,22,1,0,A 1,7.25,,S'
    unclosed = '2,0,3,"Doe, Mr. B,male,22,1,0,A 1,7.25,,S'
    short = '3,0,3,"Doe, Mr. C",male,22,1,0,A 1,7.25,'
    rows = [(i, "f.csv", i, v) for i, v in enumerate((long_name, unclosed, short))]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string")
    lines = lines.selectExpr("*", "timestamp'2026-01-05' as received_at")
    assert {r.line_no: r.reason for r in quarantine(lines).collect()} == {1: "field_count", 2: "field_count"}
