"""Names for columns that operators add to tables whose own columns may have any name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_names(table: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores before it as it takes to be new."""
    taken = {c.lower() for c in table.columns}
    spare = []
    for name in names:
        while name in taken:
            name = "_" + name
        spare.append(name)
    return spare
