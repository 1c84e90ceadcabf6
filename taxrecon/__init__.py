"""taxrecon: Brazilian tax-recovery analyses as Spark jobs.

Sub-packages:

* ``functions``  - Column helpers (text folding, codes, dates, routes, invoice numbers).
* ``operators``  - DataFrame -> DataFrame building blocks (dimensions, cleaning, tax rules).
* ``plans``      - the analyses as jobs over a folder of tables.
* ``sources``    - typed scans, the upload manifest, workbook ingest and report sinks.
* ``streaming``  - the incremental (file-arrival) variants of the jobs.
"""

__version__ = "0.1.0"
