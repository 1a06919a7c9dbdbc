"""Reusable column expressions; all run JVM-side inside whole-stage codegen."""

from pricewise.functions.columns import (
    MICROS_PER_DAY, nan_to_null, utc_date, unix_day, week_monday, clip_gain, clip_loss, fill_gain, fill_loss,
    strength_index, full_window_mean, all_present,
)
