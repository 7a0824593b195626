"""Queries over the delivered tables and the end-to-end jobs (reports, classifier, scoring)."""
