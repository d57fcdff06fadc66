"""Jobs that analyze committee receipts and donor bases."""

from giftatlas.plans.committees.audiences import (
    campaign_affinity_committees,
    committee_donor_overlap,
    committee_party_mix,
)
from giftatlas.plans.committees.receipts import (
    committee_receipts,
    committee_rolling_receipts,
    giving_concentration,
)
from giftatlas.plans.committees.slates import frequent_committee_slates
from giftatlas.plans.committees.workplaces import (
    bundled_gifts,
    top_employers_by_committee,
)

__all__ = [
    "committee_donor_overlap",
    "campaign_affinity_committees",
    "frequent_committee_slates",
    "committee_party_mix",
    "committee_receipts",
    "committee_rolling_receipts",
    "giving_concentration",
    "bundled_gifts",
    "top_employers_by_committee",
]
