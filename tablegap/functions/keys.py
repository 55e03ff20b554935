"""128-bit fingerprints that identify graph nodes and sets without a lookup table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = (
    "map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',"
    " 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)


def _serialize_key_parts(parts: tuple[str, ...]) -> str:
    """Return SQL that serializes `parts` to JSON, preserving null positions, which Spark's hash functions ignore."""
    fields = ", ".join(f"'{position}', {part}" for position, part in enumerate(parts))
    return f"to_json(named_struct({fields}), {_JSON_OPTIONS})"


def node_key(*parts: str) -> Column:
    """Hash the row's scope and the SQL expressions `parts` into a node key."""
    return F.expr(
        f"unhex(left(sha2({_serialize_key_parts(('scope', *parts))}, 256), 32))"
    )


def key_halves(*parts: str) -> Column:
    """Return a fingerprint of `parts` as a struct of two longs, `high` and `low`."""
    json_expr = _serialize_key_parts(parts)
    return F.expr(
        f"named_struct('high', xxhash64(1, {json_expr}), 'low', xxhash64(2, {json_expr}))"
    )


def set_key(*parts: str) -> Column:
    """Return an aggregate fingerprint that is equal for groups with the same set of distinct `parts`.

    Uses constant memory and supports map-side partial aggregation, regardless of set size.
    """
    json_expr = _serialize_key_parts(parts)
    return F.expr(
        f"named_struct('high', bit_xor(xxhash64(1, {json_expr})), 'low', bit_xor(xxhash64(2, {json_expr})))"
    )
