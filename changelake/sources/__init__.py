"""Data sources and sinks: topics, the lake, the warehouse and CSV exports."""
