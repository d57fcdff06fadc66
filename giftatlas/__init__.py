"""Donor research on Spark: analyze contributions by donor, recipient and geography, and link them to campaign data."""

__version__ = "0.1.0"
