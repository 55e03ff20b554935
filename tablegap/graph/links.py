"""Helpers for joining node attributes onto links and extracting them from link endpoints."""

import numpy as np
from pyspark.sql import DataFrame

from tablegap.plans.joins import join_on
from tablegap.plans.tasks import GroupBatch

ENDPOINT_COLUMNS = ("src", "dst")


def explode_endpoints(
    links: DataFrame, *passthrough_columns: str, **attributes: tuple[str, str]
) -> DataFrame:
    """Explode each link into one row per endpoint `node`. Each attribute is a (`src`, `dst`) pair of SQL expressions."""
    attributes = {"node": ENDPOINT_COLUMNS, **attributes}
    struct_fields = [
        ", ".join(f"{exprs[endpoint]} AS {name}" for name, exprs in attributes.items())
        for endpoint in (0, 1)
    ]
    return links.selectExpr(
        *passthrough_columns,
        f"inline(array(struct({struct_fields[0]}), struct({struct_fields[1]})))",
    )


def with_node_attributes(
    links: DataFrame, nodes: DataFrame, *attributes: str
) -> DataFrame:
    """Set `src_<attribute>` and `dst_<attribute>` from a table with one row per `node`. Unmatched endpoints get null."""
    for endpoint in ENDPOINT_COLUMNS:
        lookup = nodes.selectExpr(
            f"node AS {endpoint}",
            *[f"{name} AS {endpoint}_{name}" for name in attributes],
        )
        links = join_on(
            links.drop(*[f"{endpoint}_{name}" for name in attributes]),
            lookup,
            [endpoint],
            "left",
        )
    return links


def node_values(
    pack: GroupBatch, endpoint_codes: np.ndarray, attribute: str
) -> np.ndarray:
    """Return a node attribute as an array indexed by the node codes in `endpoint_codes`. Runs inside a task."""
    values = np.concatenate(
        [pack[f"{endpoint}_{attribute}"] for endpoint in ENDPOINT_COLUMNS]
    )
    by_node = np.zeros(endpoint_codes.max() + 1, values.dtype)
    by_node[endpoint_codes.ravel()] = values
    return by_node
