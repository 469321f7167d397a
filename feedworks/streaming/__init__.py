"""Structured Streaming loads.

Each function takes a stream and a checkpoint location and returns a writer that is ready to start.
The caller chooses the trigger: ``writer.start()`` runs indefinitely, while ``run_available_now``
processes the available data and stops. Late data is never dropped.
"""
