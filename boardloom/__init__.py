"""boardloom: a Spark engine for daily job-board snapshots.

It keeps a deduplicated, versioned history of job postings, brings the
vendors' payload formats into one schema, classifies titles, tags
descriptions against a skill taxonomy and builds a star schema of posting
lifecycles and hiring demand, with reports, search and data-quality checks
on top. Every job is a DataFrame plan built from built-in Spark functions.
"""

__version__ = "0.1.0"
