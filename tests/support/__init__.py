"""Test data, assertion helpers, and naive reference implementations of the jobs."""
