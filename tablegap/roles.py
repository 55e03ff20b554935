"""Comparison options: column roles, the distance metric they select, and the matching algorithm."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, StrEnum
from typing import Self

ColumnRef = int | str


class Metric(Enum):
    """The distance metric between two rows, from 0 (exact match) to 1 (unrelated)."""

    VALUE = "value"
    LABEL = "label"
    NUMERIC = "numeric"


class Algorithm(Enum):
    """The row matching algorithm: minimum total distance, closest pair first, or auction."""

    HUNGARIAN = "hungarian"
    GREEDY = "greedy"
    AUCTION = "auction"

    @classmethod
    def named(cls, name: "str | Algorithm") -> "Algorithm":
        """Look up an algorithm by name, ignoring case."""
        try:
            return cls(name.lower() if isinstance(name, str) else name)
        except ValueError:
            valid_names = ", ".join(member.value for member in cls)
            raise ValueError(
                f"Unknown matcher {name!r}; choose one of {valid_names}."
            ) from None


class Ties(StrEnum):
    """The tie-breaking rule for equally good label matchings. The choice can affect the score.

    `first`: in ascending order, each label takes its smallest feasible match, nulls last. This rule is sequential, so
    all tied pairs must fit in one task. `any`: use whichever matching is found, which scales to any number of labels.
    """

    FIRST = "first"
    ANY = "any"


@dataclass(frozen=True)
class Roles:
    """Columns by role, each given by name or by position among the selected columns.

    `values` are compared for equality. `matches` hold arbitrary labels, such as cluster ids, which are aligned first,
    with ties broken by `label_ties`. `differences` hold numbers, compared by their scaled difference.
    """

    values: Sequence[ColumnRef] = ()
    matches: Sequence[ColumnRef] = ()
    differences: Sequence[ColumnRef] = ()
    label_ties: Ties | str = Ties.FIRST

    def __post_init__(self) -> None:
        if self.label_ties not in Ties:
            raise ValueError(f"label_ties must be one of {', '.join(Ties)}.")

    @classmethod
    def of(cls, roles: Self | Mapping[str, Sequence[ColumnRef] | None]) -> Self:
        if isinstance(roles, Roles):
            return roles
        return cls(
            *(roles.get(role) or () for role in ("values", "matches", "differences"))
        )

    def metric(self) -> tuple[Metric, ColumnRef, ColumnRef]:
        """Return the first applicable two-column metric and its columns. Other roles are ignored."""
        if len(self.values) == 2:
            return Metric.VALUE, *self.values
        if len(self.values) == 1 and len(self.matches) == 1:
            return Metric.LABEL, self.values[0], self.matches[0]
        if len(self.values) == 1 and len(self.differences) == 1:
            return Metric.NUMERIC, self.values[0], self.differences[0]
        raise ValueError(
            "Give two values, a value and a match, or a value and a difference."
            " For any other mix, use mixed_distance."
        )
