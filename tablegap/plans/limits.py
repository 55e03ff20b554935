"""Size limits that control how work is distributed.

They never change an exact score. They can change which of several equally good results is returned, and where an
approximate value falls within its tolerance.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

_MAX_PARTITIONS = 100_000
_MIN_ROWS_PER_CORE = 200


class ConfigurableLimit(NamedTuple):
    """A row limit that can be overridden in the Spark configuration."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum rows a task ranks, or pairs it emits, for a single key. Keys above this limit are split.
SLICE_ROWS = ConfigurableLimit("spark.tablegap.sliceRows", 500_000)

# Lookup tables up to this many rows are broadcast. For larger ones, the planner chooses the join strategy.
LOOKUP_MAX_ROWS = ConfigurableLimit("spark.tablegap.lookupRows", 20_000)

# A graph is repeatedly reduced and split in Spark while it has more edges than this.
PIECE_ROWS = ConfigurableLimit("spark.tablegap.pieceRows", 50_000)

# Maximum edges held by one Python task (about 1 GB). Larger subgraphs stay distributed.
TASK_MAX_ROWS = ConfigurableLimit("spark.tablegap.taskRows", 2_000_000)

# Maximum tied label pairs per block for tie-breaking. Larger blocks are rejected, with no fallback to another rule.
MAX_TIED_PAIRS = ConfigurableLimit("spark.tablegap.tiedPairs", 2_000_000)


def estimate_num_partitions(df: DataFrame, rows: float, rows_per_partition: int) -> int:
    """Estimate the partitions needed to hold `rows` at `rows_per_partition` and make good use of the cores."""
    usable_cores = min(
        df.sparkSession.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_CORE
    )
    return int(
        min(max(usable_cores, rows // rows_per_partition + 1, 2), _MAX_PARTITIONS)
    )
