"""Record linkage and entity resolution for people and employers, within and across sources."""

from giftatlas.plans.linkage.employers import employer_name_resolution
from giftatlas.plans.linkage.exact import (
    link_match_rates,
    moved_donors,
    person_key_collisions,
)
from giftatlas.plans.linkage.identities import (
    contact_duplicate_clusters,
    contact_households,
    donor_identity_clusters,
)
from giftatlas.plans.linkage.tolerant import (
    best_voter_links,
    cleaned_name_links,
    fuzzy_voter_links,
)
from giftatlas.plans.linkage.voters import (
    current_voter_records,
    district_residency_check,
    donor_voting_years,
)

__all__ = [
    "link_match_rates",
    "person_key_collisions",
    "moved_donors",
    "donor_identity_clusters",
    "contact_duplicate_clusters",
    "contact_households",
    "cleaned_name_links",
    "fuzzy_voter_links",
    "best_voter_links",
    "employer_name_resolution",
    "current_voter_records",
    "donor_voting_years",
    "district_residency_check",
]
