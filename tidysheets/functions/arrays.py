"""Statistics over small arrays."""


def sorted_median(values: str) -> str:
    """Return the median of a null-free ascending array, or null if empty. Even sizes average the middle two values."""
    lower, upper = (
        f"get({values}, CAST((size({values}) - {offset}) / 2 AS INT))"
        for offset in (1, 0)
    )
    return f"(({lower} + {upper}) / 2)"
