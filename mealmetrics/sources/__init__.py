"""Reading the raw tables and managing catalog tables and staged snapshots."""
