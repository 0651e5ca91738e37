"""claimwise: a Spark-native medical claims warehouse and revenue-cycle analytics library.

Raw claims, payments, denials and master-data feeds are cleaned into staging
views, reduced to their current versions, shaped into a star schema
(dimensions and facts), summarised into monthly marts and dashboard reports,
and checked by a set of data-quality rules.  Every step is a DataFrame
function, so Catalyst plans the whole lineage and the work scales with the
cluster.
"""

__version__ = "0.1.0"
