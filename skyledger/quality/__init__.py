"""Quarantines, audits and health reports for the feeds and targets."""
