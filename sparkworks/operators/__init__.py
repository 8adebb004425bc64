"""DataFrame-to-DataFrame building blocks: SCD2 change handling, one-pass
statistics, classification metrics, range-partitioned ordering and filters."""
