"""Column expressions shared by every job: host keys, status buckets, rounding."""
