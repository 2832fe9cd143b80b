"""Test column function edge cases with ANSI mode enabled, so that any unguarded cast raises."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import array

from canteiro.functions import dates, identifiers, numbers, text
from canteiro.functions.encodings import guess_encoding
from canteiro.functions.names import unique_names
from canteiro.functions.responses import parse_json_object
from canteiro.session import session_settings
from tests.support import evaluate

INFINITY = float("inf")
DAY = date(2020, 1, 5)

CASES = {
    identifiers.pad_key: {
        "12.345.678/0001-95": "12345678000195",
        "191": "0" * 11 + "191",
        "1" * 15: "1" * 15,
        None: "0" * 14,
    },
    identifiers.digits_or_null: {
        "(11) 5555-0100": "1155550100",
        "abc": None,
        " ": None,
        "٣": None,
        None: None,
    },
    identifiers.company_key: {
        " 00.000.000/0001-91": "00000000000191",
        "1" * 11: None,
        "1" * 15: None,
        None: None,
    },
    identifiers.id_kind: {
        "1" * 14: "company",
        "111.111.111-11": "person",
        "x": "missing",
        None: "missing",
        "1": "other",
    },
    identifiers.is_company_key: {
        "1" * 14: True,
        "1" * 14 + "\n": False,
        "***123456**": False,
    },
    dates.register_date: {
        **dict.fromkeys(
            [
                "2020-01-05",
                "2020-1-5",
                "2020/01/05",
                "\t2020-01-05 \n",
                "2020-01-05T9:00 or so",
            ],
            DAY,
        ),
        **dict.fromkeys(
            [
                "2020",
                "2020-03",
                "20200105",
                "2020-02-30",
                "2020-01/05",
                "2020-01-05 x",
                "0000-01-05",
                None,
            ]
        ),
    },
    dates.iso_date_or_null: {
        **dict.fromkeys(
            ["2020-01-05", "2020-01-05T10:00:00", "2020-01-05 junk", "2020-01-059"], DAY
        ),
        **dict.fromkeys(
            [
                "2020-1-5",
                "2020-02-30",
                "05/01/2020",
                "0000-01-01",
                " 2020-01-05",
                "",
                None,
            ]
        ),
    },
    dates.iso_timestamp_or_null: {
        "2020-01-05T01:02:03.5": datetime(2020, 1, 5, 1, 2, 3, 500000),
        **dict.fromkeys(
            [
                "2020-01-05",
                "2020-01-05 23:59:60",
                "2020-01-05 01:02:03Z",
                "2020-01-05 01:02:03.1234567",
            ]
        ),
    },
    numbers.number_or_zero: {
        **{
            "1500.5": 1500.5,
            " 1e3 ": 1000.0,
            "-.5": -0.5,
            "inf": INFINITY,
            "-INFINITY": -INFINITY,
            "1e999": INFINITY,
        },
        **dict.fromkeys(["1,5", "nan", "1d", "0x1p3", "1_000", "", None], 0.0),
    },
    numbers.amount: {
        "7": Decimal(7),
        "007.5": Decimal("7.5"),
        **dict.fromkeys(["7.", "7.123", "-7", "7\n", "9" * 13]),
    },
    text.table_slug: {
        "dir\\OBRAS_Áreas.CSV": "obras_areas",
        "2024 obras.csv": "obras_2024_obras",
        "a.b/c.d.csv": "c_d",
        "a／b.csv": "a_b",
        "ﬁm__x.csv": "fim__x",
        **dict.fromkeys([".csv", "dados/.CSV"], "csv"),
        **dict.fromkeys(["..csv", "---.csv", "工事.csv", None]),
    },
    text.clean_name: {
        " Ação & Cia. ": "ACAO CIA",
        "straße": "STRAE",
        "--": "",
        None: None,
    },
    text.trigrams: {"AAAAB": ["AAA", "AAB"], "AB": []},
}


@pytest.mark.parametrize("function", CASES)
def test_edge_cases(spark, function):
    assert evaluate(spark, function, CASES[function]) == list(CASES[function].values())


def test_parse_json_object_accepts_only_one_complete_object(spark):
    valid = ["{}", ' \n{"a": [1]}\t']
    invalid = [
        "{} x",
        "{}{}",
        "{}]",
        "{},5]",
        "{},{}",
        '{"a": 1',
        "{'a': 1}",
        '{"a": 1,}',
        "[{}]",
        "null",
        "",
        None,
    ]
    actual = evaluate(
        spark, lambda body: parse_json_object(body).isNotNull(), valid + invalid
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_guess_encoding_allows_truncated_character_at_sample_boundary_but_not_eof(
    spark,
):
    files = {
        "abcé".encode(): "utf-8",
        "a😀".encode(): "utf-8",
        b"abcd\xe9": "utf-8",
        b"": "utf-8",
        b"abc\xc3": "latin-1",
        b"ab\xe0\x80x": "latin-1",
        b"\xfe\xff": "utf-16",
    }
    assert evaluate(
        spark, lambda content: guess_encoding(content, 4), files, "binary"
    ) == list(files.values())


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kathmandu"])
def test_timestamps_are_independent_of_session_time_zone(spark, zone):
    timestamps = [
        "2018-11-04 00:29:59.999999",
        "1969-12-31 23:59:59",
        "9999-12-31 23:45:00",
    ]
    aware_dt = datetime(2026, 2, 1, tzinfo=timezone(timedelta(hours=-3)))
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        incremented = evaluate(
            spark,
            lambda ts: dates.from_epoch_micros(
                dates.epoch_micros(ts.cast("timestamp_ntz")) + 1
            ),
            timestamps,
        )
        utc_timestamps = evaluate(
            spark,
            lambda _: array(
                dates.utc_timestamp_literal(aware_dt), dates.utc_timestamp_literal()
            ),
            [""],
        )[0]
    assert incremented == [
        datetime.fromisoformat(ts) + timedelta(microseconds=1) for ts in timestamps
    ]
    assert utc_timestamps[0] == datetime(2026, 2, 1, 3)
    assert abs(
        utc_timestamps[1] - datetime.now(timezone.utc).replace(tzinfo=None)
    ) < timedelta(minutes=5)


def test_unique_names():
    assert unique_names(["a", "A", None, "a_1", ""]) == [
        "a",
        "A_1",
        "column2",
        "a_1_1",
        "column4",
    ]
