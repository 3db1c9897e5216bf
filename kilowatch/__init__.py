"""Consolidate electricity tariff lists from multiple senders and monitor them for expiry with Spark."""

__version__ = "0.1.0"
