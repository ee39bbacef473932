"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables and returns the job's result as a DataFrame (lazy unless the job's
purpose is to write, in which case it writes first and returns what it wrote).
"""
