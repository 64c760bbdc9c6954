"""Market store tables and the load, rollup and retention jobs that maintain them."""
