"""Reporting tables built from the star schema, and the measures defined on them."""
