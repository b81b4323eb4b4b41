"""Data quality jobs that validate workbooks, sheets and bronze rows and flag issues for review."""
