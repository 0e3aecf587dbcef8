"""The nine standard access log reports."""
