"""Streaming jobs. Each starts and returns a query, and resumes if restarted on the same folder.

No job uses a watermark, because rows and their duplicates can arrive arbitrarily late and no row
may be dropped. State holds one small entry per id and is stored off-heap in RocksDB.
"""
