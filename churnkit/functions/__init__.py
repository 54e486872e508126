"""Column expressions: date parsing, play totals and custom aggregates."""

from churnkit.functions.aggregates import exact_mean, exact_sum, mode_of, signed_abs_max
from churnkit.functions.dates import month_start, parse_yyyymmdd, tenure_months, valid_yyyymmdd
from churnkit.functions.plays import full_pct, num_songs, short_pct

__all__ = [
    "exact_mean", "exact_sum", "mode_of", "signed_abs_max", "month_start", "parse_yyyymmdd",
    "tenure_months", "valid_yyyymmdd", "full_pct", "num_songs", "short_pct",
]
