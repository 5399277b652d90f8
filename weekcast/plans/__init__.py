"""Composite jobs: weekly series, panel, features, training, dashboard and the full run."""
