"""Sources and sinks: Parquet tables, workbook cells, workbook files and report writers."""
