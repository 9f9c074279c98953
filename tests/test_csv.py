"""Tests for CSV directories and CSV content stored in a column, using Python's csv module as the reference."""

import csv
import io
import re
import shutil
from pathlib import Path

import pytest

from riskloom.operators.nulls import MISSING_MARKERS
from riskloom.plans.audits.queries import resubmitted_ledger_files
from riskloom.plans.features.untyped import run_untyped_job
from riskloom.plans.ingest import queries
from riskloom.plans.ingest.publishing import export_csv
from riskloom.schemas import LEDGER_FILES, TRANSACTION_FIELDS, SchemaError
from tests.awkward import write_tables
from tests.support import assert_rows_equal, read_csv_parts, make_df

NUMBER_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def parse_csv_records(text):
    csv.field_size_limit(10**7)
    header, *records = [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if record
    ] or [[]]
    normalized_records = [
        [None if cell in MISSING_MARKERS else cell for cell in record]
        for record in records
    ]
    return header, [
        record + [None] * (len(header) - len(record)) for record in normalized_records
    ]


def cast_cell(cell, dtype):
    if cell is None or dtype == "string":
        return cell
    if not NUMBER_PATTERN.fullmatch(cell) or (
        dtype == "int"
        and not (float(cell).is_integer() and -(2**31) <= float(cell) < 2**31)
    ):
        raise ValueError(cell)
    return float(cell) if dtype == "double" else int(float(cell))


def expected_postings(file_id, text):
    header, records = parse_csv_records(text)
    for record in records:
        cells = dict(reversed(list(zip(map(str.lower, header), record))))
        try:
            status, values = "ok", [
                cast_cell(cells.get(name), dtype)
                for name, dtype in TRANSACTION_FIELDS.items()
            ]
        except ValueError:
            status = "bad_number"
        status = "too_many_fields" if len(record) > len(header) else status
        yield file_id, status, *(
            values if status == "ok" else [None] * len(TRANSACTION_FIELDS)
        )


def expected_columns(file_id, text):
    header, records = parse_csv_records(text)
    for index, name in enumerate(header):
        cells = [record[index] for record in records if len(record) == len(header)]
        dtype = "string"
        if cells and all(
            cell is None or NUMBER_PATTERN.fullmatch(cell) for cell in cells
        ):
            all_integers = all(
                cell
                and re.fullmatch(r"\s*[+-]?\d+\s*", cell)
                and -(2**63) <= int(cell) < 2**63
                for cell in cells
            )
            dtype = "bigint" if all_integers else "double"
        yield file_id, index + 1, name, dtype, cells.count(None)


def test_detects_resubmitted_files_regardless_of_line_endings(spark, tmp_path):
    contents = [
        "A,B\n1,2\n3,4\n",
        "\ufeffA,B\r\n1,2\r\n\r\n3,4",
        "A,B\n1,2\n3,5\n",
        "A,B\n1,2\n3,4\n",
        "A,B",
        "A,B",
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "ledger_files": [
                (index, "same.csv", text) for index, text in enumerate(contents)
            ]
        },
    )
    assert_rows_equal(resubmitted_ledger_files(spark, data_dir), [(1, 0, 2), (3, 0, 2)])


def test_untyped_job_outputs_features_inferred_types_and_invalid_cells(spark, tmp_path):
    def read_output(name, first_column=0):
        return [
            record[first_column:]
            for part in read_csv_parts(tmp_path / "out" / name)
            for record in part[1:]
        ]

    (tmp_path / "a.csv").write_text(
        'ACCT_NBR,CUST_ID,TX_AMT,DESK,LANE\nA,C,"1,250",14.0,9\nA,C,4,14,10\nA,C,1,3,9,x\n'
    )
    (tmp_path / "b.csv").write_text(
        "lane,cust_id,acct_nbr,desk,remark\nATM,C,A,3,7\nN/A,C,,2.5,\n"
    )
    paths = [str(tmp_path / name) for name in ("a.csv", "b.csv")]
    features_df = run_untyped_job(spark, paths, ["DESK", "lane"], str(tmp_path / "out"))
    assert_rows_equal(
        features_df.select("txn_count", "txn_amt_mean", "desk", "lane", "bad_cells"),
        [(3, 4.0, "14", "10", 1)],
    )
    assert {"desk": "double", "lane": "string", "remark": "bigint"}.items() < dict(
        read_output("types")
    ).items()
    assert read_output("bad_cells", 2) == [["1", "tx_amt", "1,250"]]
    assert read_output("set_aside", 2) == [["3", "A,C,1,3,9,x"]]


def test_export_overwrites_previous_output_with_standard_csv(spark, tmp_path):
    notes = [
        " padded ",
        'a,"b"',
        "back\\slash\\",
        "two\nlines",
        "dos\r\nlines",
        "mac\rline",
        "\n",
        '"',
        "N/A",
        "#x",
        "櫃檯 🖊",
    ]
    output_dir = tmp_path / "匯出 [2024] (new)"
    export_csv(spark.range(100), str(output_dir))
    rows = [(note, index * 1e7) for index, note in enumerate(notes)]
    assert_rows_equal(
        export_csv(
            make_df(spark, "note string, amount double", [*rows, ("", None)]),
            str(output_dir),
        ),
        [*rows, (None, None)],
    )
    parts = read_csv_parts(output_dir)
    assert len(parts) > 1 and all(part[0] == ["note", "amount"] for part in parts)
    assert sorted(record[0] for part in parts for record in part[1:]) == sorted(
        [*notes, ""]
    )


def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            export_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
