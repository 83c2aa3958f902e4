"""Requests, the three phases, and ready-made jobs that read a folder of tables."""
