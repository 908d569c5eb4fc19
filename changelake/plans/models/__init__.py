"""Staging views and marts, with the jobs that build, refresh and export them."""
