"""Monitoring and maintenance of the topics and the lake."""
