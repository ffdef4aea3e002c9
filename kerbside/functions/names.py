"""One spelling for column names: ``1st_Point_of_Impact`` is ``first_point_of_impact``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# (pattern, replacement) pairs, applied in order to the lower-cased name.
_NAME_REPLACEMENTS = (
    ("[^a-z0-9]+", "_"),
    ("^_|_$", ""),
    ("1st", "first"),
    ("2nd", "second"),
)


def canonical_name(name: str) -> str:
    """Normalise a schema field name to its canonical form."""
    name = name.lower()
    for pattern, replacement in _NAME_REPLACEMENTS:
        name = re.sub(pattern, replacement, name)
    return name


def canonical_header(header: Column) -> Column:
    """Normalise header names stored as column values to their canonical form."""
    header = F.lower(header)
    for pattern, replacement in _NAME_REPLACEMENTS:
        header = F.regexp_replace(header, pattern, replacement)
    return header
