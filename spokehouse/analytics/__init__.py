"""Snapshots, reports and models over the star schema."""
