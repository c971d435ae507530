"""CSV file jobs: serving stored snapshots, copying extracts to the data lake and exporting price history."""
