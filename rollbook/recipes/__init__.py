"""Recipes for common ad hoc queries. Each one demonstrates how to use a single operator."""
