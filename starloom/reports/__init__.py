"""Dashboard datasets and ad hoc analytical queries that read only from the marts."""
