"""Streaming jobs that update their results incrementally as files arrive.

Each call processes the files added since the last call with the same ``output``, and returns the full result so far.
Progress is checkpointed under ``output``, so an interrupted job resumes without losing or duplicating data.
Late data is never dropped.
"""

from giftatlas.streaming.donors import stream_donor_totals, stream_giving_bursts
from giftatlas.streaming.gifts import (
    stream_district_gifts,
    stream_supporter_gift_alerts,
)
from giftatlas.streaming.receipts import (
    stream_campaign_daily_receipts,
    stream_corrected_receipts,
)

__all__ = [
    "stream_donor_totals",
    "stream_giving_bursts",
    "stream_district_gifts",
    "stream_supporter_gift_alerts",
    "stream_campaign_daily_receipts",
    "stream_corrected_receipts",
]
