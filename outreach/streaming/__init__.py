"""Streaming jobs: event feeds and file arrivals processed as they come."""
