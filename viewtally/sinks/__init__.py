"""Sinks: the partitioned page-view store and the published report tables."""
