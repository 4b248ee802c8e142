"""healthloom: a Spark-native warehouse for community-health FHIR records.

Raw FHIR resources, landed by a replication tool as one table per resource
type, are turned into location, workforce, patient and household dimensions,
clinical facts, commodity and surveillance reporting, and immunization status,
coverage and follow-up marts.  Every transform is a ``DataFrame -> DataFrame``
function built from Spark's own operators, so Catalyst prunes columns, pushes
filters to the Parquet scan and plans the shuffles.

Layout:

* ``healthloom.sources``    reading raw tables, current-version selection, seeds
* ``healthloom.functions``  column expressions for FHIR leaves (references,
  tags, strict casts, names, ages)
* ``healthloom.operators``  the warehouse transforms, one module per domain,
  plus table maintenance (upserts, snapshots, period overwrites)
* ``healthloom.plans``      whole jobs over a data folder, reports and
  data-quality checks
* ``healthloom.streaming``  the incremental loads re-aimed at streams
"""

__version__ = "0.1.0"
