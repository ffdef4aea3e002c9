"""Names and constants inside expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """``name`` as an identifier, so that dots and spaces in it mean nothing."""
    return "`" + name.replace("`", "``") + "`"


def collection_literal(value: list | dict, data_type: str) -> Column:
    """An array or map literal. It reaches the JVM in one call, however many entries it has."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def string_map_literal(values: Mapping[str, object], value_type: str) -> Column:
    """A map literal whose keys come from the data, and may be longer than JSON allows a name."""
    keys = collection_literal(list(values), "array<string>")
    return F.map_from_arrays(
        keys, collection_literal(list(values.values()), f"array<{value_type}>")
    )
