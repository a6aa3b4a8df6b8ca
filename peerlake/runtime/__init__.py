"""Runtime utilities for jobs: file system access, scratch storage and concurrency."""
