"""Reconciliation, freshness checks, audits and alerts."""
