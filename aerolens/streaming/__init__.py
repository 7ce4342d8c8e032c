"""Continuous jobs: archive, route, notify, monitor, live counts and de-duplication.

Every job reads a stream with the Kafka source's columns (a Kafka topic or a
topic dump of files), keeps its progress in its own checkpoint and takes a
trigger: one minute by default, ``{"availableNow": True}`` for bounded
back-fills that stop once caught up.
"""
