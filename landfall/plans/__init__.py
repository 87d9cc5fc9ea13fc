"""Batch write jobs that build, refresh, compact and export the lake."""
