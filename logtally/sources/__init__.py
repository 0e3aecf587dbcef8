"""Data sources and sinks: tables, text files, uploads, reports and stores."""
