"""Column expressions used across the jobs; all built from Spark functions."""

from adrank.functions.dates import day_of, as_date
from adrank.functions.ratios import ctr_floor, ctr_zero, round_half_even_exact

__all__ = ["day_of", "as_date", "ctr_floor", "ctr_zero", "round_half_even_exact"]
