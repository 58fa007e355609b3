"""Structured Streaming versions of the filter, the running counts, the
rankings and the publishing.

Late rows count toward their own day and none is dropped, so the
aggregations carry no watermark: their state holds one entry per
(advertiser, product, day).  Use the RocksDB state store (see
``adrank.session.RECOMMENDED_CONF``) so that state lives on disk.  Results
are stated once the input has arrived; they do not depend on the arrival
order or on how the input is split into micro-batches.
"""
