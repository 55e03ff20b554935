"""SQL builders for the distance between two rows. Arguments and return values are SQL expressions."""


def finite(measure: str) -> str:
    """Cast the measure to double, replacing NaN and infinity with null so they cannot corrupt scale factors."""
    return f"if(abs(double({measure})) < double('inf'), double({measure}), NULL)"


def differing_count(*column_pairs: tuple[str, str]) -> str:
    """Count the column pairs that differ, using null-safe equality."""
    return " + ".join(f"int(NOT ({left} <=> {right}))" for left, right in column_pairs)


def value_cost(*column_pairs: tuple[str, str]) -> str:
    return f"({differing_count(*column_pairs)}) / {len(column_pairs)}D"


def gap_cost(same_key: str, left: str, right: str, scale: str) -> str:
    """Return the scaled absolute difference d if `same_key` is true, else (1 + d) / 2. A null measure yields 1."""
    scaled_diff = f"abs({left} - {right}) / {scale}"
    return f"coalesce(if({same_key}, {scaled_diff}, (1 + {scaled_diff}) / 2), 1D)"
