"""Readers and writers for the shop's tables and its raw inputs."""
