"""Inputs: staged feeds, raw CSV extract lines, the built calendar and generators."""
