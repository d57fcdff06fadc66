"""Spatial lookups and contribution aggregates for districts and ZIP areas."""

from giftatlas.plans.geography.giving import (
    district_apportioned_giving,
    geographic_giving_totals,
    top_committees_by_district,
    top_donors_by_district,
    zip_rings_around_district,
)
from giftatlas.plans.geography.maps import (
    district_zip_lists,
    district_zips,
    zip_neighbors,
)

__all__ = [
    "geographic_giving_totals",
    "district_apportioned_giving",
    "zip_rings_around_district",
    "top_donors_by_district",
    "top_committees_by_district",
    "district_zips",
    "district_zip_lists",
    "zip_neighbors",
]
