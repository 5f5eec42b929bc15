"""tarmac: a Spark-native data-quality and KPI engine for flight-fare extracts.

Raw fare records are landed as text with row lineage, checked against twelve
declarative record rules and two lookup tables, quarantined with their reasons,
gated on the reject rate, typed and reconciled with exact decimal arithmetic,
loaded into a fact table and summarised into four KPI marts.

Every step is a function from DataFrames to DataFrames; only gates and sinks
run actions.
"""

__version__ = "0.1.0"
