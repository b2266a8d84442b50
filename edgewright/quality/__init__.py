"""Audits and reports on data quality issues and how a build handles them."""
