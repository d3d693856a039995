"""Reproducible synthetic bank data generated on the cluster."""
