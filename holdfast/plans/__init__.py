"""End-to-end jobs that orchestrate table loads, refreshes, rescoring and reporting."""
