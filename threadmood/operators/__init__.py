"""Lazy DataFrame operators used to build jobs and reports."""
