"""Batch and streaming analytics for a shop's orders, invoices, addresses and social feed."""

__version__ = "0.1.0"
