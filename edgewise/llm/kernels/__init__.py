"""In-memory data structures built by a single task over a bounded shard or sample."""
