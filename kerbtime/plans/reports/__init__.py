"""Delay reports, including the four dashboard charts and planning metrics."""
