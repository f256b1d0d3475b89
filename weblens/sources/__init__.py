"""Readers for the tables and streams the jobs consume."""
