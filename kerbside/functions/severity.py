"""Target labels derived from injury severity; null for values outside the three known classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.domain import FATAL, SEVERITIES, SLIGHT
from kerbside.functions.literals import collection_literal


def is_labelled(severity_col: str = "casualty_severity") -> Column:
    """Check whether the severity is exactly Fatal, Serious or Slight."""
    return F.col(severity_col).isin(*SEVERITIES)


def fatality(severity_col: str = "casualty_severity") -> Column:
    """Return 1 for a fatal injury and 0 for a serious or slight one."""
    return F.when(is_labelled(severity_col), (F.col(severity_col) == FATAL).cast("int"))


def grievous(severity_col: str = "casualty_severity") -> Column:
    """Return 1 for a fatal or serious injury and 0 for a slight one."""
    return F.when(
        is_labelled(severity_col), (F.col(severity_col) != SLIGHT).cast("int")
    )


def severity_index(severity_col: str = "casualty_severity") -> Column:
    """Encode the severity as class index 0, 1 or 2, in alphabetical order."""
    class_indices = {name: index for index, name in enumerate(SEVERITIES)}
    return F.try_element_at(
        collection_literal(class_indices, "map<string,int>"), F.col(severity_col)
    )


def severity_name(index: Column) -> Column:
    """Decode a class index to its severity name; the inverse of :func:`severity_index`."""
    return F.get(collection_literal(list(SEVERITIES), "array<string>"), index)
