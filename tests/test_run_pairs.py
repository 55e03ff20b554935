"""Tests that pairwise clustering comparison does not materialize every record once per run pair."""

import random
from itertools import combinations

from tablegap.jobs.clusterings import clustering_distance_matrix
from tests import brute_force
from tests.helpers import normalize_rows, random_category, create_df, staged_tables


def test_staged_tables_do_not_exceed_cluster_output_row_count(spark, tmp_path):
    rng = random.Random(51)
    record_ids = [*range(110), 0, 0, 0, 1, None, None]
    runs = [
        [
            (record_id, random_category(rng, 2))
            for record_id in record_ids
            if rng.random() < 0.95
        ]
        for _ in range(6)
    ] + [[]]
    outputs = [(run_id, *row) for run_id, rows in enumerate(runs) for row in rows]
    tables = {
        "runs": create_df(
            spark,
            [(run_id, "clustering") for run_id in range(len(runs))],
            "run_id long, task string",
        ),
        "cluster_outputs": create_df(
            spark, outputs, "run_id long, record_id long, cluster_label int"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    with staged_tables() as staged:
        actual = normalize_rows(clustering_distance_matrix(spark, str(tmp_path)))
    assert max(row_count for _, row_count in staged) <= len(outputs)
    assert actual == normalize_rows(
        (
            a,
            b,
            float(
                brute_force.best_score(
                    brute_force.value_costs(*brute_force.align_labels(runs[a], runs[b]))
                )
            ),
        )
        for a, b in combinations(range(len(runs)), 2)
    )
