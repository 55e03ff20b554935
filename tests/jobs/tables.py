"""Helpers for reading the test tables as plain Python rows, independently of the library."""

import csv
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest


def parametrize_jobs(*jobs: Callable):
    """Run a test once per job, with the job's output available through the `result` fixture."""
    return pytest.mark.parametrize("job", jobs, ids=[job.__name__ for job in jobs])


def select_columns(rows: Iterable, *columns: str) -> list[tuple]:
    return [tuple(getattr(row, column) for column in columns) for row in rows]


def to_positional_pairs(report: Sequence, a: Sequence, b: Sequence) -> list[tuple]:
    """Return matched pairs with row IDs replaced by list indices. `report` must have one row per row of `a`."""
    index_a, index_b = (
        {row.row_id: index for index, row in enumerate(side)} for side in (a, b)
    )
    assert sorted(row.id_a for row in report) == sorted(index_a)
    assert all(row.distance == 1 for row in report if row.id_b is None)
    return [
        (index_a[row.id_a], index_b[row.id_b], row.distance)
        for row in report
        if row.id_b is not None
    ]


def only(rows: Sequence, column: str):
    """Return the single distinct value of `column`, failing unless there is exactly one."""
    [value] = {getattr(row, column) for row in rows}
    return value


def parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"[+-]?\d+", text) else None


def number(text: str | None) -> float | None:
    return (
        float(text)
        if text and re.fullmatch(r"[+-]?\d+(\.\d+)?(e[+-]?\d+)?|NaN|-?Inf", text)
        else None
    )


class Tables:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]

    def register(self, *columns: str) -> list[list]:
        sides = [self["records_clean"], self["records_noisy"]]
        return [select_columns(side, *columns) for side in sides] if columns else sides

    def comparisons(self, task: str, output_table: str) -> Iterator[tuple]:
        """Yield `(run, base_rows, run_rows)` for each noisy run of `task`."""
        rows = self[output_table]
        for run in self["runs"]:
            if run.task == task and run.base_run_id is not None:
                yield run, *(
                    [row for row in rows if row.run_id == run_id]
                    for run_id in (run.base_run_id, run.run_id)
                )

    def csv_lines(self, folder: str) -> list[SimpleNamespace]:
        """Return a folder's data lines ordered by file and line number, each with its parsed `fields`."""
        [dialect] = [row for row in self["csv_folders"] if row.folder == folder]
        lines = [
            line
            for line in self["csv_lines"]
            if line.folder == folder
            and line.line_text.strip(" ")
            and not (dialect.has_header and line.line_no == 0)
        ]
        for line in lines:
            [fields] = csv.reader([line.line_text], quotechar=dialect.quote_char)
            line.fields = [
                None if field in ("", dialect.null_marker) else field
                for field in fields
            ]
        return sorted(lines, key=lambda line: (line.file_name, line.line_no))

    def csv_columns(self, folder: str, converters: dict[int, Callable]) -> list[tuple]:
        indexed_fields = (
            dict(enumerate(line.fields)) for line in self.csv_lines(folder)
        )
        return [
            tuple(convert(fields.get(index)) for index, convert in converters.items())
            for fields in indexed_fields
        ]
