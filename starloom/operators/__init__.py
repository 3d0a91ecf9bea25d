"""Reusable DataFrame operators that are independent of the sales domain."""
