"""Build provider requests from the manually maintained lists, and parse the responses into the three snapshots."""
