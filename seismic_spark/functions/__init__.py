"""Column expressions shared by the operators; all built-in Spark functions."""

from seismic_spark.functions.columns import (
    activity_label,
    damage_level,
    depth_category,
    description,
    energy_joules,
    energy_tnt,
    magnitude_category,
    nan_to_null,
    round_half_even,
    tsunami_flag,
    warning_columns,
)

__all__ = [
    "activity_label",
    "damage_level",
    "depth_category",
    "description",
    "energy_joules",
    "energy_tnt",
    "magnitude_category",
    "nan_to_null",
    "round_half_even",
    "tsunami_flag",
    "warning_columns",
]
