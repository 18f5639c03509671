"""Jobs that load and maintain the warehouse and publish datasets from it."""
