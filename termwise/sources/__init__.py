"""Readers for source tables and writers for snapshots, reports and published scores."""
