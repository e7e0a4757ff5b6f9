"""Reading inputs and writing results: schemas, stored tables, CSV files and webhooks."""
