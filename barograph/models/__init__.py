"""Spark MLlib models trained on and applied to the hourly fact table.

Each supervised model is trained on readings before a local-time cutoff and evaluated against a
naive baseline on readings at or after the cutoff.
"""
