"""Column expressions shared by the operators."""

from nearfield.functions.columns import (
    DEFAULT_BOUNDS,
    DEFAULT_RADIUS,
    Bounds,
    cell_index,
    cutoff_seconds,
    finite,
    in_bounds,
    iso_week_label,
    monday_on_or_before,
    out_of_range,
    round_half_up,
    to_date_col,
    z_order,
)

__all__ = [
    "DEFAULT_BOUNDS",
    "DEFAULT_RADIUS",
    "Bounds",
    "cell_index",
    "cutoff_seconds",
    "finite",
    "in_bounds",
    "iso_week_label",
    "monday_on_or_before",
    "out_of_range",
    "round_half_up",
    "to_date_col",
    "z_order",
]
