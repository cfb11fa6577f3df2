"""Readers and writers for the raw tables and the files the workflow keeps."""
