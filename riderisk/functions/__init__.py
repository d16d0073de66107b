"""Column expressions shared by the operators."""

from riderisk.functions.geo import (EARTH_RADIUS_KM, MERCATOR_RADIUS_M, ground_cell_degrees,
                                    haversine_km, mercator_x, mercator_y)
from riderisk.functions.numeric import clip, min_max_scaled, ratio_or_zero, round_half_up_cents
from riderisk.functions.timeparse import (clock_hour, date_at_clock, duration_minutes, iso_weekday,
                                          parse_us_date, parse_wallclock)

__all__ = [
    "EARTH_RADIUS_KM", "MERCATOR_RADIUS_M", "clip", "clock_hour", "date_at_clock",
    "duration_minutes", "ground_cell_degrees", "haversine_km", "iso_weekday", "mercator_x",
    "mercator_y", "min_max_scaled", "parse_us_date", "parse_wallclock", "ratio_or_zero",
    "round_half_up_cents",
]
