"""Readers and writers for the catalog tables and the landed harvest inputs."""
