"""Audits of the change logs against business rules and delivery expectations."""
