"""Readers and writers: staged records, staged CSV folders and load targets."""
