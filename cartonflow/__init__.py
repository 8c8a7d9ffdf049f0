"""Warehouse shipping analytics on Spark.

Every job is a DataFrame transform: tables in, tables out.  ``sources`` reads
and validates raw inputs, ``functions`` holds column-level helpers,
``operators`` holds the business transforms, ``plans`` wires whole jobs that
write versioned outputs, and ``streaming`` runs the continuous variants.
"""

__version__ = "0.1.0"
