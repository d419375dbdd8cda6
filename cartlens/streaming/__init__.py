"""Structured Streaming jobs: monthly figures kept current as cart rows
arrive, and the sheet-export merge run as a file stream."""
