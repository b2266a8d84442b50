"""Shared job utilities: durable scratch tables, skew-aware joins and distributed ordering."""
