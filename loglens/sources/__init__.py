"""Readers and writers: the only modules besides ``loglens.streaming`` that touch storage."""
