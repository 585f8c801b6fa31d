"""Data quality metrics for raw data and for the rows dropped during cleaning."""
