"""Spark jobs for a warehouse of geolocated event records."""
