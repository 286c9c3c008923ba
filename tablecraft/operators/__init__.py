"""DataFrame transformations designed for skewed data, where one key may hold most rows.

Groups are pre-aggregated before the shuffle, and long series are split across tasks. Only tables
whose size is bounded by the schema or the partition count are explicitly collected or broadcast.
"""
