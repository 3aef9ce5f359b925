"""Churn pipeline for music service event logs: labelled snapshots, features, models and scoring."""
