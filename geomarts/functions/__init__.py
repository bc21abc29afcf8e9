"""Column expressions shared by every job.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation on the executors.
"""

from geomarts.functions.coords import parse_coordinate, grid_index, grid_label, cell_label
from geomarts.functions.dates import event_date, season, date_class, is_date_shaped
from geomarts.functions.keys import surrogate_key
from geomarts.functions.numeric import percent, exact_mean_rounded, int_div

__all__ = [
    "parse_coordinate",
    "grid_index",
    "grid_label",
    "cell_label",
    "event_date",
    "season",
    "date_class",
    "is_date_shaped",
    "surrogate_key",
    "percent",
    "exact_mean_rounded",
    "int_div",
]
