"""Incremental table updates from streaming micro-batches or new batch loads.

After each increment, the tables match a full refresh over the same data. A feed's tables are
maintained by streaming, incremental loads or full refreshes; do not mix modes in one database.
"""
