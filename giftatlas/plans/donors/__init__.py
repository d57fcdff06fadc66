"""Donor history, prospecting and campaign record-keeping plans."""

from giftatlas.plans.donors.backtest import prospect_backtest
from giftatlas.plans.donors.history import (
    donor_committee_summary,
    donor_cycle_change,
    donor_retention_cohorts,
    employment_spells,
    recurring_gift_streaks,
)
from giftatlas.plans.donors.prospecting import (
    campaign_headroom,
    district_prospects,
    donor_rfm_scores,
)
from giftatlas.plans.donors.records import (
    itemize_campaign_gifts,
    reconcile_contact_list,
)

__all__ = [
    "donor_committee_summary",
    "donor_cycle_change",
    "recurring_gift_streaks",
    "employment_spells",
    "donor_retention_cohorts",
    "district_prospects",
    "campaign_headroom",
    "donor_rfm_scores",
    "prospect_backtest",
    "reconcile_contact_list",
    "itemize_campaign_gifts",
]
