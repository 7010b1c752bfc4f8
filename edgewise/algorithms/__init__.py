"""Whole-graph algorithms.

The algorithms share three input schemas: *vertices* have an ``id`` column; *arcs* are directed
edges with ``src`` and ``dst``; *pairs* are undirected edges, each listed once with ``src < dst``.
"""
