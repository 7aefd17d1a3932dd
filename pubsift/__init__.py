"""pubsift: screening of bibliographic records on Spark.

Records are ingested from landed article archives or looked up from id
lists, screened by authorship, publication type and year, scored by a
pluggable relevance model, enriched with contact details from a second
source and kept in a keyed article store.  The store is served as a
date-filtered feed, a mail-merge list, JSON Lines or CSV.

Every step is a ``DataFrame -> DataFrame`` function or a ``Column``
builder, so that Catalyst plans whole jobs and the work stays on the
executors.
"""

__version__ = "0.1.0"
