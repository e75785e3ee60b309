"""Column expressions: keyed random draws, the normal quantile function,
rounding, and text helpers for HTML fragments."""

from tabloom.functions.keyed import keyed_gaussian, keyed_uniform
from tabloom.functions.normal import normal_quantile
from tabloom.functions.scalars import round_half_even, trim_spaces

__all__ = [
    "keyed_gaussian",
    "keyed_uniform",
    "normal_quantile",
    "round_half_even",
    "trim_spaces",
]
