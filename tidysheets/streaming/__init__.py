"""Streaming queries that keep tables up to date from feeds with late, out-of-order and duplicate rows.

Each `follow_*` function starts a query on a streaming DataFrame. Checkpoints are stored in the lake and all writes
are idempotent, so a query can be stopped and restarted at any time. Late rows must never be dropped, so no
watermarks are used. The jobs replay a stored table through these queries.
"""
