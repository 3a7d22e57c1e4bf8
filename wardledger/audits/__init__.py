"""Data quality checks for billing records that the reports silently drop, double-count or misstate."""
