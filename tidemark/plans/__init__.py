"""Table specs, the shop mappings, the sync engine and ready-to-run jobs."""
