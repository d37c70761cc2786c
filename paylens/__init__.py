"""paylens: payment-funnel analytics on Spark.

Loads raw payment and stage-event tables, audits and cleans them, joins
them with bank, device, stage and error lookups into a transaction-by-stage
summary, and reports drop-off, conversion, failure causes, failure rates by
segment and reconciliation against independently reported totals.
"""

__version__ = "0.1.0"
