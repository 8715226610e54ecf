"""Operators over batch and streaming frames.

``sequence`` holds the skew-safe ordered scans the others build on:
running aggregates and neighbour lookups per key in a given order.
"""
