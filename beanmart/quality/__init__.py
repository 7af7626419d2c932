"""Data-quality reports on rejected records, crosswalk errors and coverage gaps."""
