"""Change data capture (CDC) analytics for e-commerce on Spark: from CDC topics to tested, exported data marts."""

__version__ = "0.1.0"
