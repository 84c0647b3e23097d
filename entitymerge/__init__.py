"""Reconcile company records that arrive from several overlapping sources.

The package links listing, social and website records on domain and
location, scores how closely their fields agree, and resolves conflicts
into one table of merged ("golden") company records.  Every operator is a
function from DataFrames to DataFrames, so the whole job runs as ordinary
Spark plans that Catalyst optimises and the cluster executes in parallel.
"""

__version__ = "0.1.0"
