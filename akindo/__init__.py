"""Incremental order ingestion and sales analytics on Spark.

``sources`` reads the order feed and keeps the warehouse, ``functions`` holds
column expressions and keyed merges, ``operators`` the rules, merges, star
schema, reports and profiles, ``plans`` the daily load, replays and ready-made
jobs, and ``streaming`` the loads that run as files arrive.
"""
