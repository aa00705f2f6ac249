"""Analyses of posts, implemented as DataFrame transformations."""
