"""Models trained on giving history and staff-labeled match reviews."""

from giftatlas.plans.models.giving import (
    ask_amount_model,
    campaign_propensity_model,
    donor_segments,
    repeat_donor_model,
)
from giftatlas.plans.models.matching import voter_match_model
from giftatlas.plans.models.recommendations import committee_recommendations

__all__ = [
    "repeat_donor_model",
    "ask_amount_model",
    "campaign_propensity_model",
    "donor_segments",
    "voter_match_model",
    "committee_recommendations",
]
