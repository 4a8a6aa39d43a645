"""dnsgrid: a DNS access-log warehouse on Spark.

Raw resolver logs arrive as JSON envelopes, pipe-separated lines or CSV
exports.  They are parsed into a day-partitioned raw table (ODS), enriched
with client and answer-address location through distributed IP-range joins
into a detail table (DWD), compacted, and queried by reports: top clients
and domains, hourly profiles, per-target histograms over skewed keys and
sliding-window counts over the live stream.

Everything is plain DataFrame-to-DataFrame functions, shared by batch and
Structured Streaming code, so Catalyst can push filters into scans, prune
columns and pick join strategies.
"""

__version__ = "0.1.0"
