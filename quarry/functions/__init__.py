"""Column expressions used across the analyses; all run as native Spark expressions."""

from quarry.functions.parsing import coerce_numeric, price_midpoint, replace_text
from quarry.functions.flags import threshold_flag, equals_flag, score_band, size_band, all_missing_flag
from quarry.functions.calendar import season_of, day_type, SEASONS, DAY_TYPES
from quarry.functions.distributions import (
    normal_sf, normal_cdf, student_t_two_sided_p, f_upper_tail, normal_quantile,
)

__all__ = [
    "coerce_numeric", "price_midpoint", "replace_text", "threshold_flag", "equals_flag",
    "score_band", "size_band", "all_missing_flag", "season_of", "day_type", "SEASONS",
    "DAY_TYPES", "normal_sf", "normal_cdf", "student_t_two_sided_p", "f_upper_tail",
    "normal_quantile",
]
