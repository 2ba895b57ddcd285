"""Column expressions shared by the operators (all built-in Spark functions)."""

from panelspark.functions.numeric import (
    dec6,
    exact_mean,
    to_price,
    to_volume,
)

__all__ = [
    "dec6",
    "exact_mean",
    "to_price",
    "to_volume",
]
