"""careloom: healthcare feed processing as composable Spark DataFrame operators.

Staged payer files, landed flat files, HL7 / X12 / C-CDA messages and FHIR
resources are read, standardised, validated, linked, turned into resources
and flattened into analytical tables.  Every operator takes and returns
DataFrames (or is a Column expression), so Catalyst plans the whole flow.

Layout:

- ``functions``  Column expressions: text, dates, numbers, codes, FHIR JSON.
- ``sources``    table readers, landed-file routing and fixed/delimited layouts.
- ``operators``  claim, roster, vital, bundle, message and privacy operators.
- ``plans``      end-to-end flows: staging to resources, analytical tables.
- ``streaming``  Structured Streaming jobs over change events and landings.
- ``jobs``       one ``(spark, tables_dir) -> DataFrame`` entry per job.
"""

__version__ = "0.1.0"
