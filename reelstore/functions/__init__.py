"""Column expressions shared by the store's jobs (all built-in, JVM-side)."""

from reelstore.functions.dates import day_diff, month_start, week_start_sunday
from reelstore.functions.money import bill, undiscounted_bill
from reelstore.functions.text import folded, kind_label, lower_label

__all__ = ["bill", "day_diff", "folded", "kind_label", "lower_label", "month_start", "undiscounted_bill",
           "week_start_sunday"]
