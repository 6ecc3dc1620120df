"""Readers for the stored inputs: registry shards, lookups, page fetches, game-log rows."""
