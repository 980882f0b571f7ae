"""Money columns: the producer sends doubles, the stores keep decimal cents."""

from pyspark.sql import Column

from txnflow.schema import MONEY


def to_cents(amount: Column, dtype=MONEY) -> Column:
    """double -> decimal(10,2), rounding the shortest decimal text half away from zero.

    A value whose rounded magnitude does not fit the type gives null; callers flag it as an
    overflow by comparing with the input's nullness.
    """
    return amount.try_cast(dtype)


def line_total(price: Column, quantity: Column) -> Column:
    """price x quantity in double arithmetic, unrounded, as the producer computes totalAmount."""
    return price * quantity
