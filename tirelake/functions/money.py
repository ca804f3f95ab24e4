"""Exact decimal money helpers (BRL)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(18,2)"


def money_from_text(text: Column, target: str = MONEY) -> Column:
    """Numeric text (or a JSON number's text) rounded half-up to cents; junk gives NULL."""
    wide = F.trim(text).try_cast("decimal(38,12)")
    return F.round(wide, 2).try_cast(target)


def int_from_text(text: Column, target: str = "bigint") -> Column:
    """Text of a whole number (``2`` or ``2.0``) to an integer type; anything else gives NULL."""
    wide = F.trim(text).try_cast("decimal(38,12)")
    return F.when(wide == F.floor(wide), wide.try_cast(target))


def ratio(part: Column, whole: Column) -> Column:
    """Two counts divided, rounded half-up to four decimals; NULL for a whole of 0."""
    tens = F.call_function("div", part * 20_000 + whole, F.nullif(whole, F.lit(0)) * 2)
    return (tens.cast("decimal(20,0)") / 10_000).cast("decimal(18,4)")


def brl(amount: Column) -> Column:
    """Brazilian currency text: ``R$ 1.234,56`` (rounded half-up before formatting)."""
    formatted = F.format_number(F.round(amount.cast("decimal(20,2)"), 2), 2)
    return F.concat(F.lit("R$ "), F.translate(formatted, ",.", ".,"))
