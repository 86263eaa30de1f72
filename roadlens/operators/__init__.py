"""Reusable DataFrame-to-DataFrame operators the reports are composed from."""
