"""Filter clients by conditions on several attributes, using a single scan and no self-joins."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrhouse.functions.values import parse_plain_amount


@dataclass(frozen=True)
class Condition:
    """A predicate on facts whose attribute is in ``attribute_ids``.

    ``read`` maps a fact's string value to a non-null result if it matches, or to null otherwise.
    """

    attribute_ids: Sequence[int]
    read: Callable[[Column], Column]

    def passing_value(self) -> Column:
        """Return the result of ``read`` for matching facts, and null for all others."""
        is_target_attribute = F.col("attribute_id").isin(*self.attribute_ids)
        return F.when(is_target_attribute, self.read(F.col("attribute_value")))


def equals(expected: str, *attribute_ids: int) -> Condition:
    """Build a condition that matches if any of the attributes equals ``expected`` exactly."""
    return Condition(attribute_ids, lambda value: F.when(value == expected, True))


def at_least(minimum: float, *attribute_ids: int) -> Condition:
    """Build a condition that matches if any of the attributes is a plain amount >= ``minimum``."""

    def match_amount(value: Column) -> Column:
        amount = parse_plain_amount(value)
        return F.when(amount >= minimum, amount)

    return Condition(attribute_ids, match_amount)


def select_clients(
    facts: DataFrame,
    required: Sequence[Condition],
    excluded: Sequence[Condition] = (),
    output_cols: Mapping[str, Condition] | None = None,
) -> DataFrame:
    """Return the client-months that match all ``required`` and no ``excluded`` conditions.

    Each entry of ``output_cols`` adds a column with the maximum value matching its condition.
    """
    if not required:
        raise ValueError("At least one condition must be required")
    output_cols = output_cols or {}
    conditions = [*required, *excluded, *output_cols.values()]
    attribute_ids = {
        attribute_id for cond in conditions for attribute_id in cond.attribute_ids
    }
    predicates = [F.count(cond.passing_value()) > 0 for cond in required]
    predicates += [F.count(cond.passing_value()) == 0 for cond in excluded]
    max_values = [
        F.max(cond.passing_value()).alias(name) for name, cond in output_cols.items()
    ]
    return (
        facts.where(F.col("attribute_id").isin(sorted(attribute_ids)))
        .dropna(subset=["client_id", "report_dt"])
        .groupBy("client_id", "report_dt")
        .agg(reduce(and_, predicates).alias("_selected"), *max_values)
        .where("_selected")
        .drop("_selected")
    )
