"""Warehouse jobs: staging, facts, dimensions, audits and reports."""
