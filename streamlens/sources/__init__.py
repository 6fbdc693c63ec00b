"""Inputs: tables, text files, landing folders, topics and a generator."""
