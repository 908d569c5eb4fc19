"""Load lake files into the change logs and measure ingestion latency."""
