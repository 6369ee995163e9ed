"""Readers for input tables, message bodies and stored API responses, and storage for job output tables."""
