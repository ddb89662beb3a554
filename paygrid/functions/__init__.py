"""Column expressions shared by the operators (rounding, guarded division, quantiles)."""

from paygrid.functions.arithmetic import safe_div
from paygrid.functions.rounding import round_decimals, round_half_even, to_whole
from paygrid.functions.quantile import type7_combine

__all__ = ["round_decimals", "round_half_even", "safe_div", "to_whole", "type7_combine"]
