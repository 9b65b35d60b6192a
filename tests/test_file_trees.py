"""Tests that every file in an on-disk directory tree is processed, regardless of name, size or arrival time."""

import csv
import json

import pytest
from pyspark.sql import functions as F

from tablewright import CsvExtracts, Publisher
from tablewright.cli import main
from tablewright.sinks.destinations import Target
from tablewright.sources.extracts import ExtractArea
from tests.helpers import assert_same_rows, publish_single_table, collect_tuples


def test_cli_loads_hidden_and_late_arriving_files(spark, tmp_path, capsys):
    def write_landing_files(timestamp, **files):
        folder = (
            tmp_path / "landing/cli_tenant/raw/v1/things" / timestamp / "od_response"
        )
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "notes.txt").write_text("{}")
        for name, content in files.items():
            (folder / f"{name}.json").write_text(content)

    def run_load():
        assert (
            main(
                [
                    "load",
                    "--landing",
                    str(tmp_path / "landing"),
                    "--out",
                    str(tmp_path / "out"),
                ]
            )
            == 0
        )
        values = sorted(
            value
            for (value,) in collect_tuples(
                spark.table("cli_tenant__landing__raw.v1_things").select("N")
            )
        )
        return (
            capsys.readouterr().out,
            values,
            Publisher.in_folder(spark, str(tmp_path / "out")).audit.read().count(),
        )

    write_landing_files("31-01-2024 23:00:00", a='{"old":1}')
    write_landing_files("01-02-2024 10:00:00", _a='[{"n":1}]', cut="[{", empty="")
    assert run_load() == ("1 record(s) written to landing_raw_V1_THINGS\n", [1], 2)
    rejected_df = spark.read.parquet(str(tmp_path / "out/rejected_files")).select(
        F.substring_index("file_path", "/", -1)
    )
    assert_same_rows(collect_tuples(rejected_df), [("cut.json",), ("empty.json",)])

    write_landing_files("01-02-2024 10:00:00", late='[{"n":2},\n{"n":3}]')
    assert run_load() == (
        "3 record(s) written to landing_raw_V1_THINGS\n",
        [1, 2, 3],
        4,
    )
    output_files = set(tmp_path.glob("out/**/*.parquet"))
    assert run_load() == (
        "3 record(s) written to landing_raw_V1_THINGS\n",
        [1, 2, 3],
        4,
    )
    assert output_files == set(tmp_path.glob("out/**/*.parquet"))

    write_landing_files("02-02-2024 10:00:00", empty="")
    assert run_load() == ("", [1, 2, 3], 5)


@pytest.mark.parametrize("block_bytes", [97, 5000])
def test_csv_is_read_in_blocks_and_validated_per_file(spark, tmp_path, block_bytes):
    folder = tmp_path / "area/acme/crm/endpoints"
    folder.mkdir(parents=True)
    rows = [[str(i), 'é,"\n\r\n' * (i % 40)] for i in range(300)]
    for name, trailing_text in {
        "GOOD": "",
        "RAGGED": "1,2,3\r\n",
        "CUT": '1,"open',
    }.items():
        with (folder / f"{name}.csv").open("w", newline="") as file:
            csv.writer(file).writerows([["N", "NOTE"], *rows])
            file.write(trailing_text)
    (folder / "_EMPTY.csv").touch()

    area = ExtractArea.on_storage(spark, str(tmp_path / "area"), block_bytes)
    parsed = area.parse(area.tables, str(tmp_path / "parsed"))
    expected_errors = {
        "GOOD": None,
        "RAGGED": "ragged",
        "CUT": "bad_quoting",
        "_EMPTY": "empty",
    }
    assert (
        dict(collect_tuples(parsed.verdicts.select("table_name", "problem")))
        == expected_errors
    )
    valid_records = collect_tuples(
        parsed.records.join(parsed.accepted, "file_path").select("fields", "part")
    )
    assert_same_rows([fields for fields, _ in valid_records], rows)
    assert len({part for _, part in valid_records}) > 5


def test_names_exceeding_directory_name_limit_round_trip(spark, tmp_path):
    target = Target(1, 1, tenant="t" * 250, api="a/b", database="dw", schema="raw")
    for revision in "12":
        publish_single_table(
            CsvExtracts(spark, str(tmp_path)),
            target,
            "T" * 300,
            spark.range(1).coalesce(1),
            revision,
        )
    files_df = ExtractArea.on_storage(spark, str(tmp_path)).files.select(
        "tenant", "api", "table_name"
    )
    assert collect_tuples(files_df.distinct()) == [
        (target.tenant, target.api, "T" * 300)
    ]
