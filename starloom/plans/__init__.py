"""End-to-end jobs that orchestrate the warehouse layers in a fixed order."""
