"""Operators over whole tables: per-table windows, registry lookups and the HTML extraction job."""
