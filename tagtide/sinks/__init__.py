"""Writers for text reports, JSON reports and batch-partitioned tables."""
