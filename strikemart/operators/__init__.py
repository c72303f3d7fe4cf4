"""DataFrame transformations that neither depend on the current time nor manage tables.

Most only build a lazy plan. The few that reuse a result first materialize it to scratch storage.
"""
