"""Column expressions built entirely from Spark's built-in functions, so they run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def expand_struct_once(struct_col: Column) -> Column:
    """Expand an expensive struct into columns in a ``select``, evaluating it only once.

    Spark pushes filters, including inferred ones, through a projection by inlining the expressions they
    reference, which would parse the whole document again. Filters are not pushed below a generator.
    """
    return inline(array(struct_col))
