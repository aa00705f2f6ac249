"""Iterative graph algorithms on edge tables."""
