"""Display text: entity labels and report formatting."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def entity_label(prefix: str, entity_id: Column) -> Column:
    """``'<prefix> <id>'`` with the id in plain decimal, e.g. ``Product 24``."""
    return F.concat(F.lit(prefix + " "), entity_id.cast("string"))


def count_text(value: Column) -> Column:
    """A count with comma thousands separators and no decimals: ``1,235``."""
    return F.format_number(value.cast("double"), 0)


def money_text(value: Column) -> Column:
    """Whole dollars with separators: ``$1,235``."""
    return F.concat(F.lit("$"), F.format_number(value.cast("double"), 0))


def percent_text(rate: Column) -> Column:
    """A rate as a percentage with two decimals: ``12.35%``."""
    return F.concat(F.format_number(rate.cast("double") * 100, 2), F.lit("%"))
