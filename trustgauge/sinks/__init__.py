"""Writers for plain Parquet tables that can be interrupted and restarted without losing or duplicating rows.

Each table assumes at most one writer job of each type at a time.
"""
