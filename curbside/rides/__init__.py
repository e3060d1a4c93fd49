"""Ride order ingestion, operational reports and fleet planning analytics."""
