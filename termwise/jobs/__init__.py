"""Per-term batch jobs that read the source tables and write their results to a workspace."""
