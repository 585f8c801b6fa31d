"""Manager and per-owner reports, and their alert messages."""
