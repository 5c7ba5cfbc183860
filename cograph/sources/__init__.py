"""Readers of the stored tables and of the text formats, and the text writers."""
