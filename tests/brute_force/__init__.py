"""Brute-force reference implementations of the queries in pure Python. They share no code with the library."""
