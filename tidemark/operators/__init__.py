"""DataFrame-to-DataFrame operators. Each processes all series at once and is independent of the storage layer."""
