"""End-to-end jobs: the store, file loads, row merges, exports and session helpers."""
