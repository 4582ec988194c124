"""Helpers for column names that come from file headers and may contain dots or backticks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    return col(quote_identifier(name))


def require_no_name_collisions(
    new_names: Iterable[str], existing_names: Iterable[str]
) -> None:
    """Raise ``ValueError`` if new and existing names collide (ignoring case), which would be ambiguous in Spark."""
    if collisions := {name.lower() for name in new_names} & {
        name.lower() for name in existing_names
    }:
        raise ValueError(
            f"The result needs the column names {sorted(collisions)}, which the input already uses."
        )
