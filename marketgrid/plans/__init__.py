"""Mart and index jobs, and the runs that chain them."""
