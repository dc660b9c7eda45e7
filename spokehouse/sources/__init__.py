"""Data sources and sinks: the landing area, extracts and warehouse tables."""
