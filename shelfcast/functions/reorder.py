"""Reorder policy: computes order quantity and priority from weekly demand and stock on hand."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numbers import positive_part, round_to_units

# Priority labels, most urgent first.
PRIORITIES = ("ALTA", "MEDIA", "BAJA")
URGENT, NORMAL, COVERED = PRIORITIES


@dataclass(frozen=True)
class ReorderPolicy:
    """Replenishment settings: planning horizon, safety stock factor and urgency threshold."""

    horizon_days: int = 7
    safety_factor: float = 1.20
    urgent_share: float = 0.55

    def __post_init__(self) -> None:
        if self.horizon_days < 1:
            raise ValueError(
                f"horizon_days must be at least 1, got {self.horizon_days}"
            )

    def target_stock(self, demand: Column) -> Column:
        """Return demand plus safety stock, rounded to whole units."""
        return round_to_units(demand * self.safety_factor)

    def order(self, demand: Column, stock: Column) -> dict[str, Column]:
        """Return target stock, reorder units and priority, keyed by column name. Null stock gives 0 reorder units."""
        target = self.target_stock(demand)
        shortfall = positive_part(target - stock)
        priority = F.when(shortfall > demand * self.urgent_share, URGENT).when(
            shortfall > 0, NORMAL
        )
        return {
            "target_stock": target,
            "reorder_units": shortfall,
            "priority": priority.otherwise(COVERED),
        }


DEFAULT_POLICY = ReorderPolicy()


def priority_rank(priority: Column) -> Column:
    """Return a sort key that puts the most urgent priority first."""
    return F.array_position(F.lit(list(PRIORITIES)), priority)
