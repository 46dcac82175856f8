"""Batch jobs on a lake. Each takes a session and the lake's root, and is safe to run again."""
