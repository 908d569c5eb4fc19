"""Metrics for the sales dashboard."""
