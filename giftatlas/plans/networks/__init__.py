"""Donation graph analysis: proximity ranking, party lean propagation, ideal points and community detection."""

from giftatlas.plans.networks.influence import (
    campaign_proximity_rank,
    committee_communities,
    committee_ideal_points,
    party_lean_propagation,
)

__all__ = [
    "campaign_proximity_rank",
    "party_lean_propagation",
    "committee_ideal_points",
    "committee_communities",
]
