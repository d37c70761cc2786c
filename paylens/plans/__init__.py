"""Jobs that read a folder or database of raw payment tables and return, or
store, the reports: :mod:`~paylens.plans.jobs` (one function per report),
:mod:`~paylens.plans.cleaning_job` (audit, clean and publish in a database)
and :mod:`~paylens.plans.report` (every report over one stored summary)."""
