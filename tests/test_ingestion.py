"""Tests for ingesting landing files into the raw layer. The malformed lines are synthetic."""

import itertools
import os
from pathlib import Path

from spokehouse import schemas
from spokehouse.domains import BIKES, STATIONS
from spokehouse.operators.records import (
    find_malformed_lines,
    parse_lines,
    to_raw_records,
)
from spokehouse.plans.audit import FAILED, PARTIAL, SKIPPED, SUCCESS
from spokehouse.plans.ingest import ingest, loaded_files
from spokehouse.sources import landing as landing_module
from spokehouse.sources.landing import open_landing
from tests.builders import make_df, march, outage, values

BIKE_FIELDS = "ebike,available,2022-01-16,2024-09-24,12,80,v3"


def write_landing_file(
    directory: Path, name: str, *lines: str, ending: str = "\n"
) -> None:
    path = directory / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())


def reference_split_line(line: str) -> list[str | None] | None:
    """Parse a CSV line character by character and return its fields, or None if it is malformed."""
    fields, text, state = [], "", "before"
    for character in line + ",":
        if state == "quoted":
            state, text = (
                ("at quote", text) if character == '"' else (state, text + character)
            )
        elif character == ",":
            fields.append(text.rstrip(" ") if state == "plain" else text)
            text, state = "", "before"
        elif state == "plain":
            text += character
        elif character == " ":
            state = "before" if state == "before" else "after"
        elif character == '"' and state != "after":
            state, text = "quoted", text + '"' * (state == "at quote")
        elif state == "before":
            state, text = "plain", character
        else:
            return None
    return (
        None
        if state == "quoted"
        else [None if field in ("", "NULL", "null") else field for field in fields]
    )


def test_line_parsing_matches_reference_parser(spark):
    tokens = ['"', ",", " ", "\\", "NULL"]
    texts = [
        "".join(line)
        for length in range(1, 6)
        for line in itertools.product(tokens, repeat=length)
    ]
    texts += [
        '"' + 'a""' * 50_000 + '",' + "b" * 200_000,
        "," * 7,
        "," * 8,
        "\ta\t,Null,null",
    ]
    lines_df = make_df(
        spark,
        schemas.LANDED_LINES,
        [(f"{i}/bikes_inc.csv", 2, march(1), t) for i, t in enumerate(texts)],
    )
    expected = {
        f"{i}/bikes_inc.csv": reference_split_line(text)
        for i, text in enumerate(texts)
        if text.strip(" ")
    }

    lines_df = parse_lines(lines_df.selectExpr("*", "'load' AS upload_id"))
    records = {
        row["_source_file"]: list(row[3:])
        for row in to_raw_records(lines_df, BIKES).collect()
    }
    assert records == {
        path: (fields + [None] * 8)[:8] for path, fields in expected.items() if fields
    }
    rejects = dict(values(find_malformed_lines(lines_df), "file_path", "field_count"))
    assert rejects == {
        path: fields and len(fields)
        for path, fields in expected.items()
        if len(fields or []) != 8
    }


def test_ingest_routes_files_loads_them_once_and_records_rejects(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    special_name = "a+b [1] 5%/ü_bikes_master.csv"
    write_landing_file(
        landing_dir,
        special_name,
        "﻿header",
        f"B1,{BIKE_FIELDS}",
        "",
        'B2,"open',
        "B3",
        ending="\r\n",
    )
    write_landing_file(landing_dir, "bikes_inc.CSV", "header", f"B9,{BIKE_FIELDS}")
    write_landing_file(landing_dir, "stations_inc.csv", "header")

    def run_ingest():
        return [
            step.status
            for step in ingest(warehouse, str(landing_dir), [STATIONS, BIKES])
        ]

    assert run_ingest() == [SKIPPED, PARTIAL]
    assert run_ingest() == [SKIPPED, SKIPPED]
    write_landing_file(
        landing_dir, "later/bikes_inc.csv", "header", f"B4,{BIKE_FIELDS}"
    )
    assert run_ingest() == [SKIPPED, SUCCESS]
    assert [step.status for step in ingest(warehouse, str(landing_dir), [BIKES])] == [
        SKIPPED
    ]

    assert values(
        warehouse.raw[BIKES].read(), "bike_id", "firmware_version", "_source_file"
    ) == [
        ("B1", "v3", special_name),
        ("B3", None, special_name),
        ("B4", "v3", "later/bikes_inc.csv"),
    ]
    assert values(warehouse.rejects.read(), "line_no", "reason", "loaded") == [
        (4, "BROKEN_QUOTE", False),
        (5, "TOO_FEW_FIELDS", True),
    ]
    assert values(loaded_files(warehouse), "file_path", "rows_loaded") == [
        (special_name, 2),
        ("later/bikes_inc.csv", 1),
    ]


def test_overwritten_file_is_reloaded_even_if_content_is_unchanged(warehouse, tmp_path):
    for day in (1, 2, 2):
        write_landing_file(
            tmp_path / "landing",
            "bikes_inc.csv",
            "header",
            f"B1,{BIKE_FIELDS}",
            '"open',
        )
        os.utime(tmp_path / "landing" / "bikes_inc.csv", (march(day).timestamp(),) * 2)
        ingest(warehouse, str(tmp_path / "landing"), [BIKES])
    assert values(warehouse.raw[BIKES].read(), "_loaded_at") == [march(1), march(2)]
    assert values(warehouse.rejects.read(), "line_no") == [3, 3]


def test_hidden_directories_load_in_batches_and_hidden_files_fail(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing_module, "FILES_PER_LOAD", 2)
    readable_paths = [
        "_late/.more/bikes_inc.csv",
        "_late/bikes_inc.csv",
        "_part=1/bikes_inc.csv",
    ]
    for name in [*readable_paths, "_bikes_inc.csv", "_notes.txt"]:
        write_landing_file(tmp_path / "landing", name, "header", f"B1,{BIKE_FIELDS}")
    *load_steps, failed_step = ingest(warehouse, str(tmp_path / "landing"), [BIKES])
    assert [step.counts.rows_inserted for step in load_steps] == [2, 1]
    assert values(warehouse.raw[BIKES].read(), "_source_file") == readable_paths
    assert failed_step.status == FAILED and str(failed_step).endswith(
        "rename _bikes_inc.csv"
    )


def test_retry_after_partial_failure_creates_no_duplicates(
    warehouse, tmp_path, monkeypatch
):
    write_landing_file(
        tmp_path / "landing", "bikes_inc.csv", "header", f"B1,{BIKE_FIELDS}", '"open'
    )
    with monkeypatch.context() as patch:
        patch.setattr(warehouse.raw[BIKES], "append", outage)
        assert ingest(warehouse, str(tmp_path / "landing"), [BIKES])[0].status == FAILED
    ingest(warehouse, str(tmp_path / "landing"), [BIKES])

    assert values(warehouse.raw[BIKES].read(), "bike_id") == ["B1"]
    assert values(warehouse.rejects.read(), "line_no") == [3]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    set_conf("spark.sql.files.openCostInBytes", 0)
    for name in ("a.csv", "b.csv"):
        write_landing_file(tmp_path, name, *map(str, range(1, 1101)))
    lines = values(
        open_landing(spark, str(tmp_path)).lines(), "file_path", "line_no", "int(line)"
    )
    assert lines == [
        (name, line_no, line_no)
        for name in ("a.csv", "b.csv")
        for line_no in range(1, 1101)
    ]


def test_line_numbers_are_preserved_when_parallelism_drops_between_scans(
    spark, tmp_path, set_conf
):
    names = [f"{i}_bikes_inc.csv" for i in range(8)]
    for name in names:
        (tmp_path / name).write_text("1\n2\n3\n")
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.leafNodeDefaultParallelism", 8)
    lines_df = (
        open_landing(spark, str(tmp_path))
        .lines()
        .selectExpr("file_path", "line_no", "int(line)")
    )
    # Simulate a cluster scale-down: one scan plans its file splits with eight cores, the other with one.
    lines_df._jdf.queryExecution().executedPlan().collectLeaves().head().inputRDD()
    set_conf("spark.sql.leafNodeDefaultParallelism", 1)
    assert sorted(lines_df.collect()) == [
        (name, line_no, line_no) for name in names for line_no in (1, 2, 3)
    ]
