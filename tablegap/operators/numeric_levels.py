"""Find within-key pairs that an optimal numeric matching can always include, using only running totals.

Take a running sum along a key line, with +1 per A row and -1 per B row. Rows that move the sum between the same two
values form a *chain*, in which the sides alternate. Some optimal matching pairs same-key rows only if they are adjacent
in a chain (Karp and Li 1975): if a row between two partners leaves the key, it is cheaper for it to replace one of them.

Splitting a same-key pair adds a crossing and saves at most three times its gap. So at most one row leaves a *narrow*
chain, and only if the chain has odd length. Which row depends on the common line. Since prices there change by at most
1 per position, that row lies between the best choices for steadily falling and steadily rising prices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.graph.lines_in_task import CROSSING_COST
from tablegap.operators.sides import CELL_KEYS
from tablegap.plans.joins import join_on
from tablegap.plans.scans import RunningAggregate, add_running_aggregates
from tablegap.plans.staging import row_count, stage

_KEY = ["x", "scope"]
_CHAIN = ["x", "level", "scope"]

# Explode cells in batches of this size so that arrays stay bounded when a cell has many duplicate rows.
_BATCH = 4096


def presolve_within_keys(cells: DataFrame) -> DataFrame:
    """Add `paired` to the staged `cells`: the number of rows safe to match within their key, signed like `surplus`.

    The length of each pair, in positions, is added to the `gaps` of one of its two cells.
    """
    shared_keys = stage(
        cells.filter("x IS NOT NULL")
        .groupBy(*_KEY)
        .agg(F.expr("min(surplus) < 0 AND max(surplus) > 0 AS has_line"))
        .filter("has_line")
    )
    rows = _assign_chains(
        join_on(cells, shared_keys, _KEY, "left_semi"), row_count(cells)
    )
    # Cost of matching the rest of the chain without this row, up to a constant.
    cost_without_row = "2 * (y - 2 * side * moment)"
    narrow_chains = (
        rows.groupBy(*_CHAIN)
        .agg(
            F.expr("max(y) - min(y) AS width"),
            F.expr("sum(side) = 0 AS is_even"),
            F.expr(
                f"min_by(y, {cost_without_row} + y) FILTER (WHERE opens) AS first_open"
            ),
            F.expr(
                f"min_by(y, {cost_without_row} - y) FILTER (WHERE opens) AS last_open"
            ),
        )
        .filter(f"3 * width <= {CROSSING_COST}")
    )
    presolved = (
        join_on(rows, narrow_chains, _CHAIN)
        .filter("is_even OR y NOT BETWEEN first_open AND last_open")
        .groupBy(*CELL_KEYS)
        .agg(
            F.expr("sum(side) AS paired"),
            F.expr(
                "sum(if(opens = (NOT is_even AND y > last_open), double(y - previous), 0D)) AS gaps"
            ),
        )
    )
    return stage(
        join_on(cells, presolved, CELL_KEYS, "left").fillna(0, ["paired", "gaps"])
    )


def _assign_chains(cells: DataFrame, max_rows: int) -> DataFrame:
    """Explode cells into staged rows with their chain `level`, their `side`, and whether that side `opens` the chain."""
    rows = (
        add_running_aggregates(
            cells, _KEY, ["y"], max_rows, height=RunningAggregate("sum", "surplus")
        )
        .selectExpr(
            *CELL_KEYS,
            "surplus",
            "least(height - surplus, height) AS low",
            "low + abs(surplus) - 1 AS high",
        )
        .selectExpr("*", f"explode(sequence(low, high, {_BATCH})) AS batch")
        .selectExpr(
            "*", f"explode(sequence(batch, least(batch + {_BATCH - 1}, high))) AS level"
        )
        .selectExpr(
            *_CHAIN,
            "y",
            "if(surplus > 0, 1, -1) AS side",
            "(surplus > 0) = (level >= 0) AS opens",
        )
    )
    return stage(
        add_running_aggregates(
            rows,
            _CHAIN,
            ["y"],
            moment=RunningAggregate("sum", "side * y"),
            previous=RunningAggregate("max", "y", skip_own=True),
        )
    )
