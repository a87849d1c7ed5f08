"""Column-name helpers."""

from pyspark.sql import Column, functions as F


def quoted(name: str) -> Column:
    """Reference a column whose name may hold dots, brackets or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")
