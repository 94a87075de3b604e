"""Pipelines and report bundles built from the operators, and jobs over a log warehouse."""
