"""Sources and sinks: typed table scans, the upload manifest, workbook ingest and report exports."""
