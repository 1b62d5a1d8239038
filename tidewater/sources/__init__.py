"""Input schemas, stored-table readers and streaming sources."""
