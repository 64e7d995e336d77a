"""Batch jobs that maintain the bronze, silver, quarantine and gold tables."""
