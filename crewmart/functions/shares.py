"""Share-of-total calculations for pre-aggregated rows."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def share_of_group_total(value_col: str, *group_cols: Column | str) -> Column:
    """Divide a value by its group total. Uses a window, so it only suits small groups of aggregated rows."""
    return col(value_col) / F.sum(value_col).over(Window.partitionBy(*group_cols))
