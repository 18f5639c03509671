"""Model fitting on aggregated rows. Executors compute sums; only parameters reach the driver."""
