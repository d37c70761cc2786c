"""Streaming upkeep of the clean transactions, the summary and its counts.

:class:`paylens.streaming.payments.PaymentStreamJob` adds micro-batches of
raw payments and stage events to stored tables
(:mod:`paylens.streaming.store`) with exactly-once results across stops.
"""

from paylens.streaming.payments import Lookups, PaymentStreamJob, tagged_union
from paylens.streaming.store import BucketedStore

__all__ = ["BucketedStore", "Lookups", "PaymentStreamJob", "tagged_union"]
