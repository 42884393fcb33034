"""Readers and writers: the trips table, the model registry, stored tables and the prediction log."""
