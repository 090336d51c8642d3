"""Continuous versions of the landing ingest and the zone stages."""
