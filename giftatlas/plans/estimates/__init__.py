"""Low-cost approximate queries with known error bounds."""

from giftatlas.plans.estimates.lookalikes import approx_lookalike_donors
from giftatlas.plans.estimates.sketches import (
    approx_distinct_donors,
    approx_frequent_employers,
    approx_gift_quantiles,
)

__all__ = [
    "approx_lookalike_donors",
    "approx_distinct_donors",
    "approx_gift_quantiles",
    "approx_frequent_employers",
]
