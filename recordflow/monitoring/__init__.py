"""Dashboards and alerts computed from the metrics that the jobs push."""
