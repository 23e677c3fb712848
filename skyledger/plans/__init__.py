"""Batch jobs that publish, load, archive and maintain tables."""
