"""Spark jobs that move market data from exchange API responses to a relational mirror.

``plans`` contains the runnable jobs. They are built from ``sources``, ``operators``,
``streaming``, ``learning`` and ``sinks``, each of which can be used independently.
"""
