"""Test CSV loading: block splitting, byte-range splitting of large files, and dialect inference."""

import csv
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if

from canteiro.plans.base import base_from_csv_folders
from canteiro.sources import csv_blocks, csv_files
from canteiro.sources.csv_dialects import load_inferring_dialect
from canteiro.sources.csv_files import explode_cells, load_csv
from canteiro.sources.csv_folders import MalformedCsv, read_csv_folders
from canteiro.sources.transcode import transcode_folder
from tests import by_hand
from tests.support import assert_rows, collect_rows

ENCODINGS = [
    ("", "utf-8"),
    ("\ufeff", "utf-8"),
    ("\ufeff", "utf-16-le"),
    ("\ufeff", "utf-16-be"),
    ("", "cp1252"),
]
VALUES = ["007", " a ", "Ação €", 'a "b"', "a;b,c", "one\ntwo", '"\r\n\r\n"', None]


def to_csv_text(rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def make_files_df(spark, contents):
    return spark.createDataFrame(
        list(enumerate(contents)), "file_id int, content binary"
    )


@given(st.text('a"\r\n', max_size=60), st.integers(1, 9))
@settings(deadline=None, database=None)
def test_blocks_end_on_record_boundaries_for_any_chunk_size(text, chunk_size):
    data = text.encode()
    (single_block,) = csv_blocks.split_into_blocks([data], list)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_blocks, "PIECE_BYTES", chunk_size)
        blocks = list(
            csv_blocks.split_into_blocks(
                (
                    data[pos : pos + chunk_size]
                    for pos in range(0, len(data), chunk_size)
                ),
                list,
            )
        )
    assert all(
        block["data"].count(b'"') % 2 == 0 and block["data"].endswith(b"\n")
        for block in blocks[:-1]
    )
    assert (
        b"".join(block["data"] for block in blocks).split()
        == single_block["data"].split()
    )
    assert (
        blocks[-1]["first_record"] + blocks[-1]["records"]
        == 1 + single_block["records"]
    )


def test_unclosed_quote_does_not_cause_unbounded_buffering(monkeypatch):
    monkeypatch.setattr(csv_blocks, "LOOK_AHEAD_BYTES", 2**20)
    blocks = csv_blocks.read_file_blocks(
        lambda: [b'a\n"', *[b"1234567\n" * 2**15] * 200]
    )
    errors, sizes = zip(*((block["fault"], len(block["data"])) for block in blocks))
    assert set(errors) == {"broken_quoting"} and max(sizes) < 5 * 2**20 < sum(sizes) / 9


@pytest.mark.parametrize("mark, codec", ENCODINGS)
def test_well_formed_records_longer_than_lookahead_are_valid(monkeypatch, mark, codec):
    monkeypatch.setattr(csv_blocks, "LOOK_AHEAD_BYTES", 100)
    monkeypatch.setattr(csv_blocks, "PIECE_BYTES", 7)
    rows = [
        ["1", "short"],
        ["2", 'é"\n' * 300],
        ["3", "x" * 9_000],
        ["4", "\n" * 50_000],
    ]
    data = (
        (mark + to_csv_text([["id", "note"], *rows])).removesuffix("\r\n").encode(codec)
    )
    blocks = list(
        csv_blocks.read_file_blocks(
            lambda: (data[pos : pos + 7] for pos in range(0, len(data), 7))
        )
    )
    assert {block["fault"] for block in blocks} == {None}
    assert [
        row
        for block in blocks
        for row in csv_blocks.parse_block(block["data"], codec, ",", 2).to_pylist()
    ] == rows


def test_load_csv_matches_reference_parser_on_random_bytes(spark):
    rng = random.Random(7)
    fragments = [
        b"a",
        b"b",
        b",",
        b",",
        b";",
        b"|",
        b'"',
        b'""',
        b'"x,\n"',
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"\xe9",
        b"\x00",
    ]
    contents = [
        b"".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(6000)
    ]
    tables = dict(enumerate(map(by_hand.parse, contents)))
    result = load_csv(make_files_df(spark, contents), ["file_id"])
    assert_rows(
        result.malformed_files().select("file_id"),
        [(n,) for n, table in tables.items() if table is None],
    )
    expected = [
        (n, *cell) for n, table in tables.items() if table for cell in table.cells()
    ]
    assert_rows(explode_cells(result.records(), "file_id"), expected)


def test_malformed_files_are_reported_with_error_type(spark):
    errors = {
        b"": "no_header",
        b'a\n"b': "broken_quoting",
        b'a"b"\n1': "broken_quoting",
        b"a,b\n1": "field_count",
    }
    assert_rows(
        load_csv(make_files_df(spark, errors), ["file_id"]).malformed_files(),
        enumerate(errors.values()),
    )


def test_loads_very_long_fields_and_very_wide_files(spark):
    tables = [
        [["a"], ['x"\n' * 400_000], ["end"]],
        [[f"c{n}" for n in range(9000)], ['"'] * 9000],
    ]
    records_df = load_csv(
        make_files_df(spark, [to_csv_text(table).encode() for table in tables]),
        ["file_id"],
    ).records()
    expected = [
        (n, record_no, table[record_no])
        for n, table in enumerate(tables)
        for record_no in range(1, len(table))
    ]
    assert_rows(records_df.select("file_id", "record_no", "cells"), expected)


@pytest.mark.parametrize("range_bytes", [2, 31, 2**20])
def test_folder_load_preserves_row_order_for_any_split_size(
    spark, tmp_path, range_bytes
):
    rng, expected = random.Random(range_bytes), []
    for file_index, (bom, codec) in enumerate(ENCODINGS):
        rows = [
            [str(len(expected) + n), rng.choice(VALUES), rng.choice(VALUES)]
            for n in range(12)
        ]
        text = (
            bom
            + "\r\n" * file_index
            + to_csv_text([["Obra", "Área\ntotal", "a.b"], *rows], delimiter=";")
        )
        (tmp_path / f"part {file_index}%.csv").write_bytes(
            text.removesuffix("\r\n" * (file_index % 2)).encode(codec)
        )
        expected += map(tuple, rows)
    df = read_csv_folders(spark, {"t": tmp_path}, range_bytes)["t"]
    assert df.columns == ["load_ord", "Obra", "Área\ntotal", "a.b"]
    assert [row[1:] for row in sorted(collect_rows(df))] == expected


def test_merges_schemas_with_added_missing_reordered_and_duplicate_columns(
    spark, tmp_path
):
    (tmp_path / "1.csv").write_text("a,b,a\n1,2,3\n")
    (tmp_path / "2.CSV").write_text("c|a|\n4|5|6\n")
    (tmp_path / "notes.txt").write_text("not a table")
    df = read_csv_folders(spark, {"t": tmp_path})["t"].drop("load_ord")
    assert df.columns == ["a", "b", "a_1", "c", "column5"]
    assert_rows(df, [("1", "2", "3", None, None), ("5", None, None, "4", "6")])


def test_base_table_respects_file_order_and_malformed_file_prevents_commit(
    store, tmp_path
):
    dumps = {
        "works/a.csv": "work_id;registered_on\n01;2020-01-01\n02;2019-12-31\n03;2021-1-1\n",
        "areas/1.csv": "work_id;area\n01;90\n03;7\n",
        "areas/2.csv": "work_id;area\n01;50\n01;10\n03;\n",
    }
    for name, text in dumps.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    base_df = base_from_csv_folders(store, tmp_path / "works", tmp_path / "areas")
    assert_rows(base_df, [("01", "2020-01-01", "10"), ("03", "2021-1-1", None)])

    version = store.snapshot().version
    (tmp_path / "areas/3.csv").write_text("work_id;area\n01\n")
    with pytest.raises(MalformedCsv, match="3.csv: field_count"):
        base_from_csv_folders(store, tmp_path / "works", tmp_path / "areas")
    assert store.snapshot().version == version


def test_all_dialects_round_trip(spark):
    header = ["Obra", "Nome", "Área"]
    rows = [
        [f"{n:03d}", text, "1.5"]
        for n, text in enumerate(
            ["a,b;c|d\te", 'say "hi"', "d'água", "c:\\x", "x\ny", "z"] * 2
        )
    ]
    cases = [
        (delimiter, quote, escape, preamble, has_header)
        for delimiter in ",;\t|"
        for quote in "\"'"
        for escape in ("doubled", "backslash")
        for preamble in (0, 2)
        for has_header in (True, False)
    ]
    contents = []
    for delimiter, quote, escape, preamble, has_header in cases:
        options = (
            {"doublequote": False, "escapechar": "\\", "quoting": csv.QUOTE_ALL}
            if escape == "backslash"
            else {}
        )
        csv_text = to_csv_text(
            [header] * has_header + rows,
            delimiter=delimiter,
            quotechar=quote,
            **options,
        )
        contents.append(
            ("Relatório de áreas, 2025\n" * preamble + csv_text).encode("latin-1")
        )

    result = load_inferring_dialect(make_files_df(spark, contents))
    dialects_df = result.dialects.select(
        "file_id", "delimiter", "quote", "escape", "preamble_records", "has_header"
    )
    assert_rows(dialects_df, [(n, *case) for n, case in enumerate(cases)])
    data_df = result.records.filter("role = 'data'").select("file_id", "cells")
    assert_rows(data_df, [(n, row) for n in range(len(cases)) for row in rows])


def test_stray_quotes_are_literal_and_malformed_records_are_marked_rejected(spark):
    content = b'pipe;size\nsteel;2" wide\nshort\ncopper;3"\n'
    result = load_inferring_dialect(make_files_df(spark, [content]))
    assert_rows(result.dialects.select("delimiter", "quote"), [(";", None)])
    expected = [
        ("header", ["pipe", "size"]),
        ("data", ["steel", '2" wide']),
        ("data", ["copper", '3"']),
    ]
    assert_rows(
        result.records.select("role", "cells"), [*expected, ("rejected", ["short"])]
    )


def test_apostrophes_in_names_are_not_inferred_as_quotes(spark):
    rows = [["1", "'t Hooft"], ["2", "Lima"], ["3", "d'Avila"]]
    result = load_inferring_dialect(
        make_files_df(spark, [to_csv_text([["id", "name"], *rows]).encode()])
    )
    assert_rows(
        result.records.filter("role = 'data'").select("cells"), [(row,) for row in rows]
    )


def test_infers_preambles_and_headers_from_column_values(spark):
    areas = "000100000001;10.5;a\n000100000002;7.25;\n000100000003;3.00;b\n"
    categories = "Reforma;Casa\nReforma;Loja\nNova;Casa\nNova;Casa\nReforma;Casa\n"
    # File content -> (preamble record count, has_header, ambiguous, data record count).
    files = {
        f"Report;;\nObra;Metragem;Nota\n{areas}": (1, True, False, 3),
        f"2025;;\nIssued;2025-12-31;\n;;\n{areas * 4}": (3, False, False, 12),
        "Obra;2023;2024\n000100000001;1923;2020\n000100000002;7;2024\n": (
            0,
            True,
            False,
            2,
        ),
        categories: (0, False, False, 5),
        f"Categoria;Uso\n{categories}": (0, True, False, 5),
        "Ana;Recife\nBruno;Natal\nCarla;Belém\n": (0, False, True, 3),
        "Categoria;Uso\n": (0, True, True, 0),
        "Monthly report\nObra\n000100000001\n000100000002\n000100000003\n": (
            1,
            True,
            False,
            3,
        ),
        "Olho d'Água\n'Obra','Nota'\n"
        + "'000100000001','one\ntwo'\n" * 30_000: (1, True, False, 30_000),
    }
    records_df = load_inferring_dialect(
        make_files_df(spark, [text.encode() for text in files])
    ).records
    grouped = records_df.groupBy(
        "file_id", "preamble_records", "has_header", "ambiguous"
    )
    assert_rows(
        grouped.agg(count_if(col("role") == "data")),
        [(n, *expected) for n, expected in enumerate(files.values())],
    )


def test_transcode_folder_detects_encodings_and_writes_utf8(spark, tmp_path):
    late_non_ascii_text = "x" * 2**20 + "é€"
    files = {
        "empty.csv": ("", "utf-8", "utf-8"),
        "a b/wide%.csv": ("Ação\r\n" * 50_000, "utf-16", "utf-16"),
        "a b/deep/late.csv": (late_non_ascii_text, "utf-8", "cp1252"),
        "split.csv": ("x" + "é" * 2**20, "utf-8", "utf-8"),
    }
    for name, (text, _, codec) in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode(codec))
    report_df = transcode_folder(spark, tmp_path / "in", tmp_path / "out")
    expected = [
        (len(text.encode(codec)), guess, codec) for text, guess, codec in files.values()
    ]
    assert_rows(
        report_df.select("file_bytes", "guessed_encoding", "source_encoding"), expected
    )
    assert all(
        (tmp_path / "out" / name).read_bytes() == text.encode()
        for name, (text, *_) in files.items()
    )
    with pytest.raises(ValueError):
        transcode_folder(spark, tmp_path / "in", tmp_path / "in")


def test_worker_input_batch_size_is_bounded_for_large_files(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    original_conf = spark.conf.getAll
    content = b"a;b\n" + b"1234567;1234567\n" * 500_000
    result = load_csv(make_files_df(spark, [content]), ["file_id"])
    sizes = [
        size
        for (size,) in collect_rows(
            result.blocks.mapInArrow(get_batch_sizes, "size long")
        )
    ]
    assert max(sizes) < 2 * 2**20 and sum(sizes) > len(content)
    assert spark.conf.getAll == original_conf


def test_worker_output_batch_size_is_bounded_for_many_input_blocks():
    blocks = [b"1234567;1234567\n" * 2**14] * 40 + [None]
    columns = pa.array(blocks), *(
        pa.repeat(value, len(blocks)) for value in ("utf-8", ";", 2)
    )
    batches = list(csv_files._parse_batches(iter([columns])))
    assert max(batch.nbytes for batch in batches) < 3 * 2**20
    assert [len(records) for batch in batches for records in batch] == [
        2**14
    ] * 40 + [0]
