"""Source reconciliation and internal consistency checks for a loaded warehouse."""
