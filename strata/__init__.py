"""strata: document, mail, web-session, recommendation, segmentation and stream
analytics expressed as Spark DataFrame jobs.

Every operator is a plain function from DataFrames (plus parameters) to a
DataFrame, so Catalyst sees one declarative plan per job.  Jobs that read the
standard table layout live in :mod:`strata.plans`.
"""

__version__ = "0.1.0"
