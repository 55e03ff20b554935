"""The people and malformed lines in this file are synthetic test data."""

import json
from datetime import date

import pytest
from tablegap.cli import main
from tests.helpers import normalize_rows


def write_csv_folder(parent, name, *lines, file="data.csv") -> str:
    (parent / name).mkdir(exist_ok=True)
    (parent / name / file).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(parent / name)


def labelled(labels: str) -> list[str]:
    return [f"{key},{label}" for key, label in enumerate(labels.split(), 1)]


def test_cli_writes_edges_for_first_rows_then_matches_them(spark, tmp_path):
    path_a = write_csv_folder(tmp_path, "first", "id,x", "z,4", "1,0", "1,9")
    path_b = write_csv_folder(tmp_path, "second", "id,x", "2,8", "01,2", "1,0")
    options = "--cols 0 1 --values 0 --differences 1 --types bigint auto --threshold 0.7 --first-rows 2 --to".split()
    main(["edges", path_a, path_b, *options, str(tmp_path / "edges")])
    main(
        [
            "match",
            str(tmp_path / "edges"),
            "--matcher",
            "Auction",
            "--to",
            str(tmp_path / "marked"),
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "marked"))
    assert normalize_rows(result_df) == [
        (0, 1, 0.625, False, 2, 0.625),
        (1, 1, 0.25, True, 2, 0.625),
    ]


def test_cli_prints_score_and_maps_matches_to_source_lines(spark, tmp_path, capsys):
    path_a = write_csv_folder(tmp_path, "first", "key,x", "b,8", "", "a,0")
    path_b = write_csv_folder(tmp_path, "second", "'a',2", "b,?")
    options = "--cols 0 1 --values 0 --differences 1 --no-header-b --quote-b ' --null-b ? --matches-to".split()
    main(["compare", path_a, path_b, *options, str(tmp_path / "pairs")])
    assert json.loads(capsys.readouterr().out)["distance"] == pytest.approx(2 / 3)
    assert normalize_rows(
        spark.read.parquet(str(tmp_path / "pairs"))
    ) == normalize_rows(
        [
            ("a", 0, "data.csv", 1, "b,8", None, None, None, 1.0, 2 / 3),
            ("a", 1, "data.csv", 3, "a,0", 0, "data.csv", 0, 1 / 3, 2 / 3),
            ("b", 0, "data.csv", 0, "'a',2", 1, "data.csv", 3, 1 / 3, 2 / 3),
            ("b", 1, "data.csv", 1, "b,?", None, None, None, 1.0, 2 / 3),
        ]
    )


def test_cli_runs_job_and_reports_unknown_job_name(spark, data_dir, tmp_path, capsys):
    main(
        [
            "job",
            "register_values.value_pair_histogram",
            data_dir,
            "--result-to",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
    with pytest.raises(SystemExit):
        main(["job", "runs.absent", data_dir])
    assert "no job 'runs.absent'" in capsys.readouterr().err
