"""Predefined jobs and reports over the service's own tables.

Every public function takes a session and the data directory, and returns a DataFrame. Jobs that write
use a new directory inside the cluster's shared directory, and API responses are replayed from
recorded traffic, so any of them can be run at any time without touching production.
"""
