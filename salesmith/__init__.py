"""Sales warehouse on Spark.

Raw CRM and ERP extracts go through a cleaned (silver) layer into a star
schema (gold) and two reports, with audits, analytics, incremental merges
and streaming variants of the load. Every job is a plain DataFrame
function, so Catalyst plans and Spark distributes all of the work.
"""

from salesmith.config import DEFAULT_AS_OF, DEFAULT_LOAD_TIME, build_session

__all__ = ["DEFAULT_AS_OF", "DEFAULT_LOAD_TIME", "build_session"]
