"""Readers for the service's raw tables and message logs."""
