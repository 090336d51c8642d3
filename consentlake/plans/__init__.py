"""Stages, the lakehouse build, checks and analyses, composed from the operators."""
